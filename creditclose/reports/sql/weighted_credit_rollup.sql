-- uses: usable_book
SELECT CASE grouping(source_code, category) WHEN 0 THEN 'category' WHEN 1 THEN 'source'
            ELSE 'total' END AS grain,
       source_code, category, count(*) AS loan_count,
       CAST(sum(orig_balance) AS DECIMAL(28, 2)) AS balance,
       sum(weight * orig_fico) / sum(weight) FILTER (orig_fico IS NOT NULL) AS avg_orig_fico,
       sum(weight * curr_fico) / sum(weight) FILTER (curr_fico IS NOT NULL) AS avg_curr_fico,
       sum(weight * orig_ltv) / sum(weight) FILTER (orig_ltv IS NOT NULL) AS avg_orig_ltv
FROM (SELECT *, CAST(orig_balance AS DOUBLE) AS weight FROM usable_book WHERE orig_balance > 0)
GROUP BY ROLLUP (source_code, category)
HAVING loan_count > 0
