-- uses: review_entries, month_ends, keyed_loans
SELECT *, least(afs_rows, ml_rows, il_rows, open_rows) > 0 AS ready
FROM (SELECT p.period_suffix, m.day AS as_of,
             count(*) FILTER (e.source_code = 'AFS') AS afs_rows,
             count(*) FILTER (e.source_code = 'ML') AS ml_rows,
             count(*) FILTER (e.source_code = 'IL') AS il_rows,
             (SELECT count(*) FROM keyed_loans AS l
              WHERE l.is_reported AND l.date_key = m.date_key) AS open_rows,
             max(e.loaded_at) AS last_review_at
      FROM (SELECT period_suffix FROM review_entries
            UNION SELECT period_suffix FROM month_ends SEMI JOIN loans USING (date_key)) AS p
      LEFT JOIN month_ends AS m ON m.period_suffix = p.period_suffix
      LEFT JOIN review_entries AS e ON e.period_suffix = p.period_suffix
      GROUP BY p.period_suffix, m.day, m.date_key)
