-- uses: review_entries
SELECT * EXCLUDE (key_f) FROM review_entries WHERE period_suffix = '123117'
