-- uses: matched_fields
SELECT DISTINCT source_f AS source_code, account_f AS account_id, field_name, system_value,
                review_value, review_value - system_value AS difference
FROM matched_fields
WHERE system_value <> review_value
