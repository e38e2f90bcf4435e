-- uses: one_row_per_loan
SELECT *, balance / nullif(sum(balance) OVER (PARTITION BY category), 0) AS balance_share
FROM (SELECT category,
             CASE WHEN orig_fico BETWEEN 300 AND 619 THEN '300-619'
                  WHEN orig_fico BETWEEN 620 AND 679 THEN '620-679'
                  WHEN orig_fico BETWEEN 680 AND 739 THEN '680-739'
                  WHEN orig_fico BETWEEN 740 AND 850 THEN '740-850'
                  ELSE 'unknown' END AS score_band,
             CASE WHEN coalesce(orig_ltv, 0) <= 0 THEN 'unknown'
                  WHEN orig_ltv <= 60 THEN '0-60'
                  WHEN orig_ltv <= 80 THEN '60-80'
                  WHEN orig_ltv <= 90 THEN '80-90'
                  WHEN orig_ltv <= 100 THEN '90-100'
                  ELSE 'over 100' END AS ltv_band,
             count(*) AS loan_count, count(*) FILTER (included = 'Y') AS reviewed_count,
             CAST(coalesce(sum(orig_balance), 0) AS DECIMAL(28, 2)) AS balance
      FROM one_row_per_loan
      GROUP BY 1, 2, 3)
