-- uses: open_months, month_ends, latest_loan_months
SELECT *, loan_count / sum(loan_count) OVER (PARTITION BY date_key, from_band) AS move_share
FROM (SELECT l.date_key, l.band AS from_band, coalesce(n.band, 'gone') AS to_band,
             count(*) AS loan_count
      FROM open_months AS l
      LEFT JOIN open_months AS n
          ON n.source_code = l.source_code AND n.account_id = l.account_id
             AND n.month_no = l.month_no + 1
      WHERE l.month_no + 1 IN (SELECT month_no
                               FROM month_ends SEMI JOIN latest_loan_months USING (date_key))
      GROUP BY 1, 2, 3)
