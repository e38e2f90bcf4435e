-- uses: keyed_loans
SELECT key_name, key_value, count(*) AS row_estimate
FROM (SELECT unnest(['customer_key', 'loan_key', 'collateral_key', 'review_key']) AS key_name,
             unnest([customer_key_f, loan_key_f, collateral_key_f, review_key_f]) AS key_value
      FROM keyed_loans)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING row_estimate * 1000 >= (SELECT count(*) FROM loans)
