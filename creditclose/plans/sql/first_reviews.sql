-- The review of each account that an update takes its values from.
-- uses: distinct_reviews
SELECT * FROM distinct_reviews
WHERE period_suffix = '123117'
QUALIFY row_number() OVER (
    PARTITION BY key_f
    ORDER BY source_code, orig_ltv NULLS LAST, orig_fico NULLS LAST, curr_fico NULLS LAST,
             check_status NULLS LAST) = 1
