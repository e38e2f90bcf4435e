-- The first close's own fills stay; the first of today's reviews fills what is still missing.
-- uses: system_values, early_reviews, first_reviews
SELECT s.source_f AS extract_name, s.date_key, s.source_code, s.account_id, s.formatted_id,
       s.category, coalesce(s.curr_fico, early.curr_fico, d.curr_fico) AS curr_fico,
       s.lien_position, s.orig_date,
       coalesce(s.orig_fico, early.orig_fico, d.orig_fico) AS orig_fico,
       coalesce(s.orig_ltv, early.orig_ltv, d.orig_ltv) AS orig_ltv,
       d.check_status, 'Y' AS included
FROM system_values AS s
LEFT JOIN early_reviews AS early ON early.key_f = s.review_key_f
JOIN first_reviews AS d ON d.key_f = s.review_key_f
WHERE s.date_key = 20171231
