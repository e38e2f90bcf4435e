-- uses: matched_fields, review_entries, month_ends
SELECT source_f AS source_code, account_f AS account_id, review_key_f AS review_key, field_name,
       recorded AS review_value, day AS review_period
FROM (SELECT DISTINCT source_f, account_f, review_key_f, field_name
      FROM matched_fields
      WHERE coalesce(system_value, review_value) IS NULL AND account_f IS NOT NULL)
JOIN (SELECT key_f AS review_key_f, day, loaded_at,
             unnest(['orig_ltv', 'orig_fico', 'curr_fico']) AS field_name,
             CAST(unnest([orig_ltv, orig_fico, curr_fico]) AS DECIMAL(14, 4)) AS recorded
      FROM review_entries JOIN month_ends USING (period_suffix)
      WHERE day < DATE '2017-12-31') USING (review_key_f, field_name)
WHERE recorded IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_f, account_f, review_key_f, field_name
                           ORDER BY day DESC, loaded_at DESC, recorded) = 1
