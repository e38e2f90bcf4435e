-- The open ledger rows of every month-end, once per combination of lookup matches.
-- uses: keyed_loans, month_ends, lookup_rows
SELECT l.*, m.period_suffix, o.fico AS origination_min_fico, c.fico AS collateral_guarantor_fico,
       if(l.is_commercial AND c.fico IS NOT NULL, 'collateral', 'origination') AS fico_system,
       if(l.is_commercial, 'collateral',
          if(e.key_f IS NULL, 'loan_facts', 'employee') || if(l.lien_position = 1, '_ltv', '_cltv'))
           AS ltv_system,
       if(fico_system = 'collateral', c.fico, o.fico) AS orig_fico,
       CASE ltv_system
           WHEN 'collateral' THEN c.ltv
           WHEN 'employee_ltv' THEN e.ltv
           WHEN 'employee_cltv' THEN e.cltv
           WHEN 'loan_facts_ltv' THEN f.ltv
           WHEN 'loan_facts_cltv' THEN f.cltv
       END AS orig_ltv
FROM keyed_loans AS l
JOIN month_ends AS m USING (date_key)
LEFT JOIN lookup_rows AS o ON o.lookup_name = 'origination' AND o.key_f = l.customer_key_f
LEFT JOIN lookup_rows AS e ON e.lookup_name = 'employee_facts' AND e.key_f = l.customer_key_f
LEFT JOIN lookup_rows AS f ON f.lookup_name = 'loan_facts' AND f.key_f = l.loan_key_f
LEFT JOIN lookup_rows AS c ON c.lookup_name = 'collateral' AND c.key_f = l.collateral_key_f
WHERE l.is_reported
