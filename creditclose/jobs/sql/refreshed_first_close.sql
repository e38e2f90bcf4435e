-- The snapshot of the first close, filled from all reviews, with its old and new flag and status.
-- uses: system_values, early_reviews, first_reviews
SELECT s.date_key, s.source_code, s.account_id, s.formatted_id, s.category,
       coalesce(s.curr_fico, d.curr_fico) AS curr_fico, s.lien_position, s.orig_date,
       coalesce(s.orig_fico, d.orig_fico) AS orig_fico,
       coalesce(s.orig_ltv, d.orig_ltv) AS orig_ltv,
       if(d.key_f IS NULL, 'NA', d.check_status) AS check_status,
       if(d.key_f IS NULL, 'N', 'Y') AS included,
       if(early.key_f IS NULL, 'N', 'Y') AS was_included,
       early.check_status AS old_status
FROM system_values AS s
LEFT JOIN early_reviews AS early ON early.key_f = s.review_key_f
LEFT JOIN first_reviews AS d ON d.key_f = s.review_key_f
WHERE s.date_key = 20171231
