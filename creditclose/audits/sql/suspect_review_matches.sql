-- uses: open_loans, distinct_reviews
SELECT l.source_code, l.account_id, l.formatted_id, r.source_code AS review_list,
       r.formatted_id AS review_formatted_id, r.check_status,
       CASE WHEN r.source_code <> l.source_f THEN 'other_list'
            WHEN upper(rtrim(r.formatted_id, ' ')) <> l.formatted_f THEN 'id_conflict' END AS issue
FROM open_loans AS l
JOIN distinct_reviews AS r ON r.period_suffix = '123117' AND r.key_f = l.review_key_f
WHERE issue IS NOT NULL
