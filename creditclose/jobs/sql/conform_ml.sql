SELECT account_no AS account_id, account_no AS formatted_id, original_ltv_used AS orig_ltv,
       original_fico AS orig_fico, current_fico AS curr_fico, checked AS check_status,
       period_suffix, loaded_at, 'ML' AS source_code
FROM review_ml
