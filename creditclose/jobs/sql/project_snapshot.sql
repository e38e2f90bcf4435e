-- uses: matched_loans
SELECT date_key, source_code, account_id, formatted_id, category, curr_fico, lien_position,
       orig_date, orig_fico, orig_ltv, check_status, included
FROM matched_loans
