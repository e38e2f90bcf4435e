-- uses: open_loans, lookup_rows, distinct_reviews
SELECT l.*,
       (SELECT count(*) FROM lookup_rows
        WHERE lookup_name = 'origination' AND key_f = l.customer_key_f) AS origination_rows,
       (SELECT count(*) FROM lookup_rows
        WHERE lookup_name = 'loan_facts' AND key_f = l.loan_key_f) AS loan_facts_rows,
       (SELECT count(*) FROM lookup_rows
        WHERE lookup_name = 'employee_facts' AND key_f = l.customer_key_f) AS employee_facts_rows,
       (SELECT count(*) FROM lookup_rows
        WHERE lookup_name = 'collateral' AND key_f = l.collateral_key_f) AS collateral_rows,
       (SELECT count(*) FROM distinct_reviews
        WHERE period_suffix = '123117' AND key_f = l.review_key_f) AS review_rows
FROM open_loans AS l
