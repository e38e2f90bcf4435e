-- uses: open_loans, lookup_rows
SELECT source_code, account_id, formatted_id, e.key_f IS NOT NULL AS is_employee_loan,
       if(is_employee_loan, e.ltv, f.ltv) AS ltv, if(is_employee_loan, e.cltv, f.cltv) AS cltv
FROM open_loans
LEFT JOIN lookup_rows AS e ON e.lookup_name = 'employee_facts' AND e.key_f = customer_key_f
LEFT JOIN lookup_rows AS f ON f.lookup_name = 'loan_facts' AND f.key_f = loan_key_f
