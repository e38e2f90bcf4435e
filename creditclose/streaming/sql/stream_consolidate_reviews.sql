-- uses: review_entries
SELECT DISTINCT period_suffix, key_f AS account_id, upper(rtrim(formatted_id, ' ')) AS formatted_id,
                orig_ltv, orig_fico, curr_fico, upper(rtrim(check_status, ' ')) AS check_status,
                source_code
FROM review_entries
