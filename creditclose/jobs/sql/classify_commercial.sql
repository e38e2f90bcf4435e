-- uses: keyed_loans
SELECT date_key, source_code, account_id, formatted_id, category, is_commercial FROM keyed_loans
