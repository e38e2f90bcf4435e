-- uses: system_values
SELECT source_code, account_id, formatted_id, category, collateral_guarantor_fico,
       origination_min_fico, orig_fico
FROM system_values
WHERE date_key = 20171231
