-- uses: keyed_loans, month_ends, review_entries
SELECT date_key,
       CASE grouping(source_f, category_f) WHEN 0 THEN 'source_category' WHEN 1 THEN 'source'
            WHEN 2 THEN 'category' ELSE 'total' END AS grain,
       source_f AS source_code, category_f AS category, count(*) AS loan_rows,
       count(*) FILTER (reviewed) AS reviewed_rows,
       CAST(coalesce(sum(orig_balance), 0) AS DECIMAL(28, 2)) AS balance,
       CAST(coalesce(sum(orig_balance) FILTER (reviewed), 0) AS DECIMAL(28, 2)) AS reviewed_balance
FROM (SELECT l.*, EXISTS (FROM review_entries AS e
                          WHERE e.period_suffix = m.period_suffix AND e.key_f = l.review_key_f)
                      AS reviewed
      FROM keyed_loans AS l JOIN month_ends AS m USING (date_key)
      WHERE is_reported)
GROUP BY date_key, CUBE (source_f, category_f)
