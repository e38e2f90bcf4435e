-- uses: one_row_per_loan
SELECT source_code, account_id, category,
       CAST(row_number() OVER (PARTITION BY source_code, category
                               ORDER BY orig_ltv DESC, orig_balance DESC NULLS LAST, account_id)
            AS INTEGER) AS ltv_rank,
       orig_ltv, orig_fico, orig_balance, included
FROM one_row_per_loan
WHERE orig_ltv IS NOT NULL
QUALIFY ltv_rank <= 25
