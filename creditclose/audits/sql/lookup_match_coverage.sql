-- uses: match_counts
SELECT source_f AS source_code, lookup_name, count(*) AS loan_rows,
       count(*) FILTER (used_key IS NULL) AS null_key,
       count(*) FILTER (used_key IS NOT NULL AND matches = 0) AS unmatched,
       count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many
FROM (SELECT source_f,
             unnest(['origination', 'loan_facts', 'employee_facts', 'collateral', 'reviews'])
                 AS lookup_name,
             unnest([customer_key, loan_key, customer_key, collateral_key, review_key]) AS used_key,
             unnest([origination_rows, loan_facts_rows, employee_facts_rows, collateral_rows,
                     review_rows]) AS matches
      FROM match_counts)
GROUP BY source_f, lookup_name
