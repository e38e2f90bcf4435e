-- uses: keyed_loans
SELECT date_key, source_code, account_id, formatted_id, customer_key FROM keyed_loans
