-- uses: keyed_loans
SELECT DISTINCT source_code, account_id, formatted_id, customer_key, loan_key, collateral_key,
                review_key
FROM keyed_loans
