-- uses: open_months, month_ends, latest_loan_months
SELECT date_key, source_code, count(was) AS opening_loans,
       count(*) FILTER (was IS NULL) AS entered_loans,
       count(*) FILTER (now IS NULL) AS exited_loans, count(now) AS closing_loans,
       CAST(coalesce(sum(was), 0) AS DECIMAL(28, 2)) AS opening_balance,
       CAST(coalesce(sum(now) FILTER (was IS NULL), 0) AS DECIMAL(28, 2)) AS entered_balance,
       CAST(coalesce(sum(was) FILTER (now IS NULL), 0) AS DECIMAL(28, 2)) AS exited_balance,
       CAST(coalesce(sum(now - was), 0) AS DECIMAL(28, 2)) AS restated_balance,
       CAST(coalesce(sum(now), 0) AS DECIMAL(28, 2)) AS closing_balance
FROM (SELECT month_no + 1 AS month_no, source_code, account_id,
             CAST(coalesce(orig_balance, 0) AS DECIMAL(28, 2)) AS was
      FROM open_months)
FULL JOIN (SELECT month_no, source_code, account_id, coalesce(orig_balance, 0) AS now
           FROM open_months) USING (month_no, source_code, account_id)
JOIN (FROM month_ends SEMI JOIN latest_loan_months USING (date_key)) USING (month_no)
GROUP BY date_key, source_code
