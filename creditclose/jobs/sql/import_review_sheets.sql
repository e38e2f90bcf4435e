-- uses: sheet_lines
SELECT sheet_id, line_no, list_code, period_suffix, fields[1] AS account_id,
       fields[2] AS formatted_id, TRY_CAST(fields[3] AS DECIMAL(9, 4)) AS orig_ltv,
       TRY_CAST(fields[4] AS INTEGER) AS orig_fico, TRY_CAST(fields[5] AS INTEGER) AS curr_fico,
       fields[6] AS check_status
FROM sheet_lines
WHERE reason IS NULL
