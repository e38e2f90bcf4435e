-- uses: lookup_rows
SELECT lookup_name, key_f AS lookup_key, count(*) AS row_count,
       count(DISTINCT (fico, ltv, cltv)) AS value_sets, count(DISTINCT stored_key) AS spellings,
       value_sets > 1 AS conflicting
FROM lookup_rows
WHERE key_f IS NOT NULL
GROUP BY lookup_name, key_f
HAVING row_count > 1
