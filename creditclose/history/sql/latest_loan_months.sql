-- uses: keyed_loans, month_ends
SELECT date_key, source_f AS source_code, account_f AS account_id, formatted_id,
       category_f AS category, orig_balance, curr_fico, lien_position, orig_date,
       status_f AS loan_status, loaded_at,
       count(*) OVER (PARTITION BY date_key, source_f, account_f) AS versions
FROM keyed_loans SEMI JOIN month_ends USING (date_key)
WHERE source_f IS NOT NULL AND account_f IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date_key, source_f, account_f
    ORDER BY loaded_at DESC, curr_fico NULLS LAST, status_f NULLS LAST, category_f NULLS LAST,
             formatted_id NULLS LAST, lien_position NULLS LAST, orig_balance NULLS LAST,
             orig_date NULLS LAST) = 1
