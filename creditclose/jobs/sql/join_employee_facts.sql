-- uses: open_loans, lookup_rows
SELECT source_code, account_id, formatted_id, ltv, cltv, key_f IS NOT NULL AS matched
FROM open_loans
LEFT JOIN lookup_rows ON lookup_name = 'employee_facts' AND key_f = customer_key_f
