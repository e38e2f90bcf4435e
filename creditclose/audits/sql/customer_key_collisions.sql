-- uses: match_counts
SELECT customer_key_f AS customer_key, count(DISTINCT (source_f, account_f)) AS loan_count,
       count(DISTINCT formatted_f) AS formatted_ids, count(DISTINCT source_f) AS sources,
       max(origination_rows) AS origination_rows, max(employee_facts_rows) AS employee_rows
FROM match_counts
WHERE customer_key_f IS NOT NULL AND account_f IS NOT NULL
GROUP BY customer_key_f
HAVING loan_count > 1
