-- uses: system_values, distinct_reviews
SELECT s.*, r.orig_ltv AS review_orig_ltv, r.orig_fico AS review_orig_fico,
       r.curr_fico AS review_curr_fico, r.source_code AS review_list, r.check_status,
       if(r.key_f IS NULL, 'N', 'Y') AS included
FROM system_values AS s
LEFT JOIN distinct_reviews AS r ON r.period_suffix = s.period_suffix AND r.key_f = s.review_key_f
