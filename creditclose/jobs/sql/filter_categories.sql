-- uses: keyed_loans
SELECT date_key, source_code, account_id, formatted_id, category, orig_balance, curr_fico,
       lien_position, orig_date, loan_status, loaded_at
FROM keyed_loans
WHERE is_real_estate
