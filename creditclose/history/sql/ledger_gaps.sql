-- uses: open_months, latest_loan_months
SELECT l.source_code, l.account_id, l.date_key AS last_seen_key, n.date_key AS seen_again_key,
       CAST(n.month_no - l.month_no - 1 AS INTEGER) AS missing_months
FROM open_months AS l
JOIN open_months AS n
    ON n.source_code = l.source_code AND n.account_id = l.account_id AND n.month_no > l.month_no + 1
ANTI JOIN latest_loan_months AS seen
    ON seen.source_code = l.source_code AND seen.account_id = l.account_id
       AND seen.date_key > l.date_key AND seen.date_key < n.date_key
