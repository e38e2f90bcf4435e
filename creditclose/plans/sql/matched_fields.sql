-- The year-end snapshot with one row per reconciled value.
-- uses: matched_loans
SELECT source_f, account_f, category_f, review_key_f, included,
       unnest(['orig_ltv', 'orig_fico', 'curr_fico']) AS field_name,
       CAST(unnest([orig_ltv, orig_fico, curr_fico]) AS DECIMAL(14, 4)) AS system_value,
       CAST(unnest([review_orig_ltv, review_orig_fico, review_curr_fico]) AS DECIMAL(14, 4))
           AS review_value
FROM matched_loans
WHERE date_key = 20171231
