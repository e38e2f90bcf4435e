SELECT account_no_0002 AS account_id, account_no_0002 AS formatted_id, final_ltv AS orig_ltv,
       original_fico AS orig_fico, current_fico AS curr_fico, manually_checked AS check_status,
       period_suffix, loaded_at, 'IL' AS source_code
FROM review_il
