-- uses: loan_books
SELECT source_code, account_id,
       CASE WHEN o.date_key IS NULL THEN 'added' WHEN n.date_key IS NULL THEN 'dropped'
            ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', concat_ws(',',
           if(o.category IS DISTINCT FROM n.category, 'category', NULL),
           if(o.lien_position IS DISTINCT FROM n.lien_position, 'lien_position', NULL),
           if(o.orig_balance IS DISTINCT FROM n.orig_balance, 'orig_balance', NULL),
           if(o.orig_date IS DISTINCT FROM n.orig_date, 'orig_date', NULL),
           if(o.orig_fico IS DISTINCT FROM n.orig_fico, 'orig_fico', NULL),
           if(o.orig_ltv IS DISTINCT FROM n.orig_ltv, 'orig_ltv', NULL)), NULL) AS changed_columns,
       o.orig_fico AS old_orig_fico, n.orig_fico AS new_orig_fico,
       o.orig_ltv AS old_orig_ltv, n.orig_ltv AS new_orig_ltv
FROM (FROM loan_books WHERE date_key = 20171130) AS o
FULL JOIN (FROM loan_books WHERE date_key = 20171231) AS n USING (source_code, account_id)
WHERE changed_columns IS DISTINCT FROM ''
