-- uses: open_months, latest_loan_months, month_ends
SELECT l.date_key, l.source_code, l.account_id, arg_max(s.curr_fico, s.date_key) AS carried_fico,
       max(s.date_key) AS from_key, CAST(min(l.month_no - s.month_no) AS INTEGER) AS months_stale
FROM open_months AS l
LEFT JOIN (FROM latest_loan_months JOIN month_ends USING (date_key)
           WHERE curr_fico BETWEEN 300 AND 850) AS s
    ON s.source_code = l.source_code AND s.account_id = l.account_id AND s.date_key < l.date_key
WHERE l.band = 'unknown'
GROUP BY l.date_key, l.source_code, l.account_id
