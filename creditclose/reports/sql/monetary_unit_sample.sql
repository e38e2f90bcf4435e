-- uses: open_months
SELECT *, CAST(CAST(running_balance * 100 AS HUGEINT) // 1000000000
               - CAST((running_balance - orig_balance) * 100 AS HUGEINT) // 1000000000 AS BIGINT)
              AS hits
FROM (SELECT source_code, account_id, orig_balance,
             CAST(sum(orig_balance) OVER (ORDER BY source_code, account_id) AS DECIMAL(28, 2))
                 AS running_balance
      FROM open_months
      WHERE date_key = 20171231 AND orig_balance > 0)
WHERE hits > 0
