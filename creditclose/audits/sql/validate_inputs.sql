-- uses: month_ends
WITH expected (table_name, names) AS (
    VALUES ('loans', ['date_key', 'source_code', 'account_id', 'formatted_id', 'category',
                      'orig_balance', 'curr_fico', 'lien_position', 'orig_date', 'loan_status']),
           ('origination', ['customer_key', 'min_fico']),
           ('loan_facts', ['loan_key', 'ltv', 'cltv']),
           ('employee_facts', ['customer_key', 'ltv', 'cltv']),
           ('collateral', ['collateral_key', 'guarantor_fico', 'final_ltv']),
           ('review_afs', ['account_no', 'formatted_no', 'orig_ltv', 'original_fico',
                           'current_fico', 'check_mark']),
           ('review_ml', ['account_no', 'original_ltv_used', 'original_fico', 'current_fico',
                          'checked']),
           ('review_il', ['account_no_0002', 'final_ltv', 'original_fico', 'current_fico',
                          'manually_checked'])
), as_text AS (
    SELECT 'loans' AS table_name, date_key AS row_key,
           [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] AS texts
    FROM loans
    UNION ALL SELECT 'origination', NULL, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM origination
    UNION ALL SELECT 'loan_facts', NULL, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM loan_facts
    UNION ALL
    SELECT 'employee_facts', NULL, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM employee_facts
    UNION ALL SELECT 'collateral', NULL, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM collateral
    UNION ALL SELECT 'review_afs', NULL, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM review_afs
    UNION ALL SELECT 'review_ml', NULL, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM review_ml
    UNION ALL SELECT 'review_il', NULL, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM review_il
), cells AS (
    SELECT table_name, row_key, texts IS NOT NULL AS is_row, unnest(names) AS column_name,
           unnest(texts[:len(names)]) AS cell
    FROM expected LEFT JOIN as_text USING (table_name)
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell IS NULL) AS null_count,
       count(*) FILTER (CASE
           WHEN column_name LIKE '%fico%' THEN TRY_CAST(cell AS DOUBLE) NOT BETWEEN 300 AND 850
           WHEN column_name LIKE '%ltv%' THEN TRY_CAST(cell AS DOUBLE) NOT BETWEEN 2 AND 200
           WHEN column_name = 'date_key' THEN row_key NOT IN (SELECT date_key FROM month_ends)
           WHEN column_name = 'orig_balance' THEN TRY_CAST(cell AS DOUBLE) <= 0
           WHEN column_name = 'lien_position' THEN TRY_CAST(cell AS DOUBLE) < 1
           WHEN column_name = 'orig_date'
               THEN cell <= '1900-01-01' OR TRY_CAST(replace(cell, '-', '') AS BIGINT) > row_key
           ELSE regexp_matches(cell, '^$|^[ \t\x{A0}]|[ \t\x{A0}]$') END) AS suspect_count
FROM cells
GROUP BY table_name, column_name
