-- uses: open_loans, distinct_reviews
SELECT l.source_code, l.account_id, l.formatted_id, r.account_id AS review_account_id,
       r.formatted_id AS review_formatted_id, r.orig_ltv AS review_orig_ltv,
       r.orig_fico AS review_orig_fico, r.curr_fico AS review_curr_fico,
       r.check_status AS review_check_status, r.source_code AS review_source_code,
       if(r.key_f IS NULL, NULL, true) AS review_found
FROM open_loans AS l
LEFT JOIN distinct_reviews AS r ON r.period_suffix = '123117' AND r.key_f = l.review_key_f
