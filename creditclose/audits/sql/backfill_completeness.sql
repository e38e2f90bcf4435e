-- uses: matched_fields
SELECT source_f AS source_code, category_f AS category, field_name, count(*) AS row_count,
       count(*) FILTER (system_value IS NULL) AS missing_before,
       count(review_value) FILTER (system_value IS NULL) AS filled,
       count(*) FILTER (coalesce(system_value, review_value) IS NULL AND included = 'Y')
           AS missing_reviewed,
       count(*) FILTER (system_value IS NULL AND included = 'N') AS missing_unreviewed,
       count(coalesce(system_value, review_value)) / count(*) AS complete_share
FROM matched_fields
GROUP BY source_f, category_f, field_name
