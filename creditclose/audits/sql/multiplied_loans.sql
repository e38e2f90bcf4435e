-- uses: match_counts
SELECT source_code, account_id, formatted_id, origination_rows, loan_facts_rows,
       employee_facts_rows, collateral_rows, review_rows,
       greatest(origination_rows, 1) * greatest(loan_facts_rows, 1) * greatest(collateral_rows, 1)
           * greatest(employee_facts_rows, 1) * greatest(review_rows, 1) AS report_rows
FROM match_counts
WHERE report_rows > 1
