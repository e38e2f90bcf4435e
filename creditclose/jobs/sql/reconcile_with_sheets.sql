-- uses: system_values, review_entries, import_review_sheets
WITH entries AS (
    FROM review_entries
    UNION ALL BY NAME
    SELECT *, list_code AS source_code, upper(rtrim(account_id, ' ')) AS key_f
    FROM import_review_sheets
), reviews AS (
    SELECT key_f, orig_ltv, orig_fico, curr_fico, min(check_status) AS check_status
    FROM entries AS e
    WHERE period_suffix = '123117'
    GROUP BY key_f, upper(rtrim(formatted_id, ' ')), orig_ltv, orig_fico, curr_fico,
             upper(rtrim(e.check_status, ' ')), source_code
)
SELECT s.date_key, s.source_code, s.account_id, s.formatted_id, s.category,
       coalesce(s.curr_fico, r.curr_fico) AS curr_fico, s.lien_position, s.orig_date,
       coalesce(s.orig_fico, r.orig_fico) AS orig_fico,
       coalesce(s.orig_ltv, r.orig_ltv) AS orig_ltv,
       r.check_status, if(r.key_f IS NULL, 'N', 'Y') AS included
FROM system_values AS s
LEFT JOIN reviews AS r ON r.key_f = s.review_key_f
WHERE s.date_key = 20171231
