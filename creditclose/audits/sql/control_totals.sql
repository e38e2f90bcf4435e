-- uses: keyed_loans, open_loans, lookup_rows, system_values, matched_loans
WITH originated AS (
    SELECT l.* FROM open_loans AS l
    LEFT JOIN lookup_rows ON lookup_name = 'origination' AND key_f = customer_key_f
), with_facts AS (
    SELECT l.* FROM originated AS l
    LEFT JOIN lookup_rows ON lookup_name = 'loan_facts' AND key_f = loan_key_f
), with_employees AS (
    SELECT l.* FROM with_facts AS l
    LEFT JOIN lookup_rows ON lookup_name = 'employee_facts' AND key_f = customer_key_f
), staged AS (
    SELECT 1 AS stage_no, date_key, orig_balance FROM loans
    UNION ALL SELECT 2, date_key, orig_balance FROM keyed_loans WHERE in_sources
    UNION ALL SELECT 3, date_key, orig_balance FROM open_loans
    UNION ALL SELECT 4, date_key, orig_balance FROM originated
    UNION ALL SELECT 5, date_key, orig_balance FROM with_facts
    UNION ALL SELECT 6, date_key, orig_balance FROM with_employees
    UNION ALL SELECT 7, date_key, orig_balance FROM system_values
    UNION ALL SELECT 8, date_key, orig_balance FROM matched_loans
    UNION ALL SELECT 9, date_key, orig_balance FROM matched_loans WHERE included = 'Y'
), stages (stage_no, stage) AS (
    VALUES (1, 'period'), (2, 'source'), (3, 'open'), (4, 'origination'), (5, 'loan_facts'),
           (6, 'employee_facts'), (7, 'collateral'), (8, 'reviews'), (9, 'included')
)
SELECT stage_no, stage, count(date_key) AS row_count,
       CAST(coalesce(sum(orig_balance), 0) AS DECIMAL(28, 2)) AS balance
FROM stages LEFT JOIN (FROM staged WHERE date_key = 20171231) USING (stage_no)
GROUP BY stage_no, stage
