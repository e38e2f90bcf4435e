-- uses: matched_loans, first_reviews
SELECT s.date_key, s.source_code, s.account_id, s.formatted_id, s.category,
       coalesce(s.curr_fico, d.curr_fico) AS curr_fico, s.lien_position, s.orig_date,
       coalesce(s.orig_fico, d.orig_fico) AS orig_fico,
       coalesce(s.orig_ltv, d.orig_ltv) AS orig_ltv, s.check_status, s.included
FROM matched_loans AS s
LEFT JOIN first_reviews AS d ON d.key_f = s.review_key_f
WHERE s.date_key = 20171231
