SELECT date_key, category, pct, len(scores) AS row_count,
       scores[(pct * len(scores) + 99) // 100] AS fico_estimate
FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS pct
      FROM (SELECT date_key, upper(rtrim(category, ' ')) AS category,
                   list(curr_fico ORDER BY curr_fico) AS scores
            FROM loans
            WHERE curr_fico BETWEEN 300 AND 850
            GROUP BY 1, 2))
