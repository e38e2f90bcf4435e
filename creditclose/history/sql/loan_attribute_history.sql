-- uses: latest_loan_months, month_ends
SELECT source_code, account_id, min(date_key) AS from_key, max(date_key) AS to_key,
       CAST(count(*) AS INTEGER) AS month_count, formatted_id, category, lien_position, loan_status,
       to_key = (SELECT max(date_key) FROM latest_loan_months) AS is_current
FROM (SELECT *, month_no - row_number() OVER (
                    PARTITION BY source_code, account_id, formatted_id, category, lien_position,
                                 loan_status
                    ORDER BY date_key) AS stretch
      FROM latest_loan_months JOIN month_ends USING (date_key))
GROUP BY source_code, account_id, formatted_id, category, lien_position, loan_status, stretch
