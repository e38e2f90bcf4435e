-- uses: filled_loans
SELECT date_key, source_code, account_id, formatted_id, category, orig_balance, curr_fico,
       lien_position, orig_date, orig_fico, orig_ltv, check_status, included
FROM filled_loans
WHERE date_key = 20171231 AND is_real_estate
