-- uses: sheet_lines
SELECT r.*, count(line_no) - count(reason) AS accepted_lines, count(reason) AS rejected_lines
FROM (SELECT min(sheet_id) AS sheet_id, list_code, period_suffix,
             min(received_at) AS first_received_at, count(*) AS copies
      FROM review_sheets
      GROUP BY list_code, period_suffix, content) AS r
LEFT JOIN sheet_lines USING (sheet_id)
GROUP BY ALL
