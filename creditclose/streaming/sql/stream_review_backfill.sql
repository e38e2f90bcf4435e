-- uses: system_values, review_entries
SELECT s.date_key, s.source_code, s.account_id, s.formatted_id, s.category,
       coalesce(s.curr_fico, w.curr_fico) AS curr_fico, s.lien_position, s.orig_date,
       coalesce(s.orig_fico, w.orig_fico) AS orig_fico,
       coalesce(s.orig_ltv, w.orig_ltv) AS orig_ltv, w.check_status,
       if(w.key_f IS NULL, 'N', 'Y') AS included
FROM system_values AS s
LEFT JOIN (FROM review_entries
           WHERE period_suffix = '123117'
           QUALIFY row_number() OVER (
               PARTITION BY key_f
               ORDER BY loaded_at DESC, source_code, orig_ltv NULLS LAST, orig_fico NULLS LAST,
                        curr_fico NULLS LAST, check_status NULLS LAST) = 1) AS w
    ON w.key_f = s.review_key_f
WHERE s.date_key = 20171231
