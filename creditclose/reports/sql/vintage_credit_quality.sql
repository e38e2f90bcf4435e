-- uses: usable_book
SELECT source_code, vintage, loan_count, scores[(len(scores) + 1) // 2] AS median_orig_fico,
       ratios[(len(ratios) + 1) // 2] AS median_orig_ltv,
       ratios[(9 * len(ratios) + 9) // 10] AS p90_orig_ltv, mean_score_change
FROM (SELECT source_code, CAST(year(orig_date) AS INTEGER) AS vintage, count(*) AS loan_count,
             list(orig_fico ORDER BY orig_fico) FILTER (orig_fico IS NOT NULL) AS scores,
             list(orig_ltv ORDER BY orig_ltv) FILTER (orig_ltv IS NOT NULL) AS ratios,
             avg(curr_fico - orig_fico) AS mean_score_change
      FROM usable_book
      GROUP BY 1, 2)
