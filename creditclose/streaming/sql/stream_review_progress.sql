-- uses: review_entries
SELECT source_code AS review_list, period_suffix, CAST(loaded_at AS DATE) AS load_day,
       count(*) AS review_rows, count(DISTINCT key_f) AS accounts,
       count(*) FILTER (key_f IS NULL OR orig_ltv IS NULL OR orig_fico IS NULL OR curr_fico IS NULL)
           AS incomplete_rows
FROM review_entries
GROUP BY 1, 2, 3
