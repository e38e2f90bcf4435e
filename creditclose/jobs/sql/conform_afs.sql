SELECT account_no AS account_id, formatted_no AS formatted_id, orig_ltv,
       original_fico AS orig_fico, current_fico AS curr_fico, check_mark AS check_status,
       period_suffix, loaded_at, 'AFS' AS source_code
FROM review_afs
