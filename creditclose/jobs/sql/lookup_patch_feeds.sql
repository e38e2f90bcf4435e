-- uses: matched_loans, lookup_rows
WITH keyed AS (
    SELECT *, unnest(['origination', 'employee_facts', 'loan_facts', 'collateral']) AS lookup_name,
           unnest([customer_key_f, customer_key_f, loan_key_f, collateral_key_f]) AS lookup_key
    FROM matched_loans
    WHERE date_key = 20171231
), offers AS (
    SELECT lookup_name, lookup_key, 'min_fico' AS column_name,
           CAST(review_orig_fico AS DECIMAL(14, 4)) AS value
    FROM keyed
    WHERE lookup_name = 'origination' AND orig_fico IS NULL
    UNION ALL
    SELECT lookup_name, lookup_key,
           if(is_commercial, 'final_ltv', if(lien_position = 1, 'ltv', 'cltv')), review_orig_ltv
    FROM keyed
    WHERE split_part(lookup_name, '_', 1) = split_part(ltv_system, '_', 1) AND orig_ltv IS NULL
), proposals AS (
    SELECT lookup_name, lookup_key, column_name, min(value) AS low_value, max(value) AS high_value
    FROM offers
    WHERE value IS NOT NULL AND lookup_key <> ''
    GROUP BY ALL
), loan_counts AS (
    SELECT lookup_name, lookup_key, count(DISTINCT (source_f, account_f)) AS loan_count
    FROM keyed
    GROUP BY ALL
), compared AS (
    SELECT p.*, loan_count, count(r.key_f) > 0 AS has_key,
           bool_or(CASE column_name WHEN 'min_fico' THEN r.fico WHEN 'cltv' THEN r.cltv
                                    ELSE r.ltv END <> low_value) AS contradicts
    FROM proposals AS p
    JOIN loan_counts USING (lookup_name, lookup_key)
    LEFT JOIN lookup_rows AS r ON r.lookup_name = p.lookup_name AND r.key_f = p.lookup_key
    GROUP BY ALL
)
SELECT * EXCLUDE (has_key, contradicts),
       CASE WHEN loan_count > 1 THEN 'shared'
            WHEN low_value <> high_value OR contradicts THEN 'disputed'
            WHEN has_key THEN 'update'
            ELSE 'insert' END AS action
FROM compared
