-- uses: lookup_rows, keyed_loans
SELECT lookup_name, key_f AS lookup_key, count(*) AS row_count
FROM lookup_rows
ANTI JOIN (SELECT unnest(['origination', 'employee_facts', 'loan_facts', 'collateral'])
                      AS lookup_name,
                  unnest([customer_key_f, customer_key_f, loan_key_f, collateral_key_f]) AS key_f
           FROM keyed_loans) AS reached USING (lookup_name, key_f)
WHERE key_f IS NOT NULL
GROUP BY lookup_name, key_f
