-- uses: system_values, early_reviews, month_end_reconciliation
WITH first_close AS (
    SELECT s.date_key, s.source_code, s.account_id, s.formatted_id, s.category,
           coalesce(s.curr_fico, r.curr_fico) AS curr_fico, s.lien_position, s.orig_date,
           coalesce(s.orig_fico, r.orig_fico) AS orig_fico,
           coalesce(s.orig_ltv, r.orig_ltv) AS orig_ltv, r.check_status,
           if(r.key_f IS NULL, 'N', 'Y') AS included
    FROM system_values AS s
    LEFT JOIN early_reviews AS r ON r.key_f = s.review_key_f
    WHERE s.date_key = 20171231 AND s.loaded_at < TIMESTAMP '2018-01-10'
)
SELECT * EXCLUDE (is_first), count(*) FILTER (is_first) AS first_rows,
       count(*) FILTER (NOT is_first) AS current_rows
FROM (SELECT *, true AS is_first FROM first_close
      UNION ALL SELECT *, false FROM month_end_reconciliation)
GROUP BY ALL
HAVING first_rows <> current_rows
