-- The year-end's distinct reviews as they stood at the first close.
-- uses: review_entries
SELECT key_f, orig_ltv, orig_fico, curr_fico, min(check_status) AS check_status
FROM review_entries AS e
WHERE period_suffix = '123117' AND loaded_at < TIMESTAMP '2018-01-10'
GROUP BY key_f, upper(rtrim(formatted_id, ' ')), orig_ltv, orig_fico, curr_fico,
         upper(rtrim(e.check_status, ' ')), source_code
