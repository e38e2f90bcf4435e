-- uses: matched_loans
SELECT source_code, account_id, formatted_id,
       coalesce(m.orig_fico, review_orig_fico) AS orig_fico,
       if(m.orig_fico IS NULL, if(review_orig_fico IS NULL, 'missing', 'review'), fico_system)
           AS orig_fico_origin,
       coalesce(m.orig_ltv, review_orig_ltv) AS orig_ltv,
       if(m.orig_ltv IS NULL, if(review_orig_ltv IS NULL, 'missing', 'review'), ltv_system)
           AS orig_ltv_origin,
       coalesce(m.curr_fico, review_curr_fico) AS curr_fico,
       if(m.curr_fico IS NULL, if(review_curr_fico IS NULL, 'missing', 'review'), 'loans')
           AS curr_fico_origin,
       review_list
FROM matched_loans AS m
WHERE date_key = 20171231
