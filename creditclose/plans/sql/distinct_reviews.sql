-- uses: review_entries
SELECT key_f, min(account_id) AS account_id, min(formatted_id) AS formatted_id, orig_ltv,
       orig_fico, curr_fico, min(check_status) AS check_status, source_code, period_suffix
FROM review_entries AS e
GROUP BY period_suffix, key_f, upper(rtrim(e.formatted_id, ' ')), orig_ltv, orig_fico, curr_fico,
         upper(rtrim(e.check_status, ' ')), source_code
