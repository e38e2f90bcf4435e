-- uses: matched_loans
SELECT source_code, account_id, formatted_id, m.orig_ltv AS system_orig_ltv,
       m.orig_fico AS system_orig_fico, m.curr_fico AS system_curr_fico,
       coalesce(m.orig_ltv, review_orig_ltv) AS orig_ltv,
       coalesce(m.orig_fico, review_orig_fico) AS orig_fico,
       coalesce(m.curr_fico, review_curr_fico) AS curr_fico
FROM matched_loans AS m
WHERE date_key = 20171231
