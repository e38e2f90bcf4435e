-- uses: distinct_reviews
SELECT key_f AS account_id, count(*) AS review_rows,
       string_agg(DISTINCT source_code, ',' ORDER BY source_code) AS lists,
       max(orig_ltv) - min(orig_ltv) AS ltv_spread,
       CAST(max(orig_fico) AS BIGINT) - min(orig_fico) AS orig_fico_spread,
       CAST(max(curr_fico) AS BIGINT) - min(curr_fico) AS curr_fico_spread,
       count(DISTINCT (orig_ltv, orig_fico, curr_fico)) > 1 AS values_differ
FROM distinct_reviews
WHERE period_suffix = '123117' AND key_f IS NOT NULL
GROUP BY key_f
HAVING review_rows > 1
