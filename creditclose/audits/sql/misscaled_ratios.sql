-- uses: lookup_rows, open_loans
SELECT lookup_name, key_f AS lookup_key, column_name, stored_value,
       CAST(CAST(stored_value AS DECIMAL(28, 4)) * if(stored_value < 2, 100, 0.01) AS DECIMAL(9, 4))
           AS suggested_value,
       coalesce(uses, 0) AS open_rows
FROM (SELECT lookup_name, key_f,
             unnest([if(lookup_name = 'collateral', 'final_ltv', 'ltv'), 'cltv']) AS column_name,
             unnest([ltv, cltv]) AS stored_value
      FROM lookup_rows)
LEFT JOIN (SELECT lookup_name, key_f, count(*) AS uses
           FROM (SELECT unnest(['employee_facts', 'loan_facts', 'collateral']) AS lookup_name,
                        unnest([customer_key_f, loan_key_f, collateral_key_f]) AS key_f
                 FROM open_loans)
           GROUP BY lookup_name, key_f) USING (lookup_name, key_f)
WHERE stored_value BETWEEN 0.02 AND 20000 AND stored_value NOT BETWEEN 2 AND 200
