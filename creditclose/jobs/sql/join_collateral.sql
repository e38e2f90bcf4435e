-- uses: open_loans, lookup_rows
SELECT source_code, account_id, formatted_id, fico AS guarantor_fico, ltv AS final_ltv,
       key_f IS NOT NULL AS matched
FROM open_loans
LEFT JOIN lookup_rows ON lookup_name = 'collateral' AND key_f = collateral_key_f
