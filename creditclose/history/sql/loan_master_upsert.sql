-- uses: latest_loan_months
SELECT source_code, account_id, min(date_key) OVER loan AS first_key, date_key AS last_key,
       CAST(sum(versions) OVER loan AS BIGINT) AS rows_seen, formatted_id, category, orig_balance,
       curr_fico, loan_status
FROM latest_loan_months
WINDOW loan AS (PARTITION BY source_code, account_id)
QUALIFY date_key = max(date_key) OVER loan
