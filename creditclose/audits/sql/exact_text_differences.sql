-- uses: keyed_loans, lookup_rows, review_entries, month_end_reconciliation
WITH exact_loans AS (
    SELECT *, if(source_code = 'AFS', account_id, formatted_id) AS exact_review_key,
           category IN ('Commercial Real Estate Mtgs', 'Multifamily Mtgs 5+ Units') AS commercial
    FROM keyed_loans
    WHERE date_key = 20171231 AND source_code IN ('AFS', 'ML', 'IL') AND loan_status = 'OPEN'
), exact_reviews AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM review_entries WHERE period_suffix = '123117'
), exact_run AS (
    SELECT l.date_key, l.source_code, l.account_id, l.formatted_id, l.category,
           coalesce(l.curr_fico, r.curr_fico) AS curr_fico, l.lien_position, l.orig_date,
           coalesce(if(commercial, c.fico, NULL), o.fico, r.orig_fico) AS orig_fico,
           coalesce(CASE WHEN commercial THEN c.ltv
                         WHEN e.stored_key IS NOT NULL THEN if(lien_position = 1, e.ltv, e.cltv)
                         ELSE if(lien_position = 1, f.ltv, f.cltv) END, r.orig_ltv) AS orig_ltv,
           r.check_status, if(r.account_id IS NULL, 'N', 'Y') AS included
    FROM exact_loans AS l
    LEFT JOIN lookup_rows AS o ON o.lookup_name = 'origination' AND o.stored_key = customer_key
    LEFT JOIN lookup_rows AS e ON e.lookup_name = 'employee_facts' AND e.stored_key = customer_key
    LEFT JOIN lookup_rows AS f ON f.lookup_name = 'loan_facts' AND f.stored_key = loan_key
    LEFT JOIN lookup_rows AS c ON c.lookup_name = 'collateral' AND c.stored_key = collateral_key
    LEFT JOIN exact_reviews AS r ON r.account_id = exact_review_key
)
SELECT * EXCLUDE (is_exact), count(*) FILTER (NOT is_exact) AS folded_rows,
       count(*) FILTER (is_exact) AS exact_rows
FROM (SELECT *, false AS is_exact FROM month_end_reconciliation
      UNION ALL SELECT *, true FROM exact_run)
GROUP BY ALL
HAVING folded_rows <> exact_rows
