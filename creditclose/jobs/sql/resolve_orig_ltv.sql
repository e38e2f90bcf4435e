-- uses: system_values
SELECT source_code, account_id, formatted_id, category, lien_position, orig_ltv
FROM system_values
WHERE date_key = 20171231
