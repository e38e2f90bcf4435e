-- uses: sheet_lines
SELECT sheet_id, line_no, list_code, reason, raw_line FROM sheet_lines WHERE reason IS NOT NULL
UNION ALL
SELECT sheet_id, 0, list_code, 'empty_sheet', NULL
FROM review_sheets
WHERE coalesce(content, '') = ''
