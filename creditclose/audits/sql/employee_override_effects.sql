-- uses: open_loans, lookup_rows
SELECT source_code, account_id, formatted_id, if(lien_position = 1, 'ltv', 'cltv') AS ratio_name,
       if(ratio_name = 'ltv', e.ltv, e.cltv) AS employee_value,
       if(ratio_name = 'ltv', f.ltv, f.cltv) AS standard_value,
       CASE WHEN employee_value IS NOT DISTINCT FROM standard_value THEN 'same'
            WHEN employee_value IS NULL THEN 'hides'
            WHEN standard_value IS NULL THEN 'supplies'
            ELSE 'changes' END AS effect
FROM open_loans
JOIN lookup_rows AS e ON e.lookup_name = 'employee_facts' AND e.key_f = customer_key_f
LEFT JOIN lookup_rows AS f ON f.lookup_name = 'loan_facts' AND f.key_f = loan_key_f
WHERE NOT is_commercial
