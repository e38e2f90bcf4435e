-- uses: distinct_reviews, keyed_loans, open_loans
SELECT r.* EXCLUDE (period_suffix, key_f),
       CASE WHEN key_f IS NULL THEN 'no_account'
            WHEN key_f IN (SELECT review_key_f FROM keyed_loans
                           WHERE date_key = 20171231 AND in_sources) THEN 'not_open'
            WHEN key_f IN (SELECT review_key_f FROM keyed_loans
                           WHERE date_key = 20171231) THEN 'other_source'
            WHEN key_f IN (SELECT review_key_f FROM keyed_loans) THEN 'other_period'
            ELSE 'unknown' END AS reason
FROM distinct_reviews AS r
ANTI JOIN open_loans ON review_key_f = key_f
WHERE period_suffix = '123117'
