-- The four lookups in one shape.
SELECT *, upper(rtrim(stored_key, ' ')) AS key_f
FROM (SELECT 'origination' AS lookup_name, customer_key AS stored_key, min_fico AS fico,
             CAST(NULL AS DECIMAL(9, 4)) AS ltv, CAST(NULL AS DECIMAL(9, 4)) AS cltv
      FROM origination
      UNION ALL SELECT 'loan_facts', loan_key, NULL, ltv, cltv FROM loan_facts
      UNION ALL SELECT 'employee_facts', customer_key, NULL, ltv, cltv FROM employee_facts
      UNION ALL
      SELECT 'collateral', collateral_key, guarantor_fico, final_ltv, NULL FROM collateral)
