SELECT table_name, row_count, CAST(list_sum(filled) AS BIGINT) AS filled_cells
FROM (SELECT 'loans' AS table_name, count(*) AS row_count,
             [count(date_key), count(source_code), count(account_id), count(formatted_id),
              count(category), count(orig_balance), count(curr_fico), count(lien_position),
              count(orig_date), count(loan_status), count(loaded_at)] AS filled
      FROM loans
      UNION ALL
      SELECT 'origination', count(*), [count(customer_key), count(min_fico)] FROM origination
      UNION ALL
      SELECT 'loan_facts', count(*), [count(loan_key), count(ltv), count(cltv)] FROM loan_facts
      UNION ALL
      SELECT 'employee_facts', count(*), [count(customer_key), count(ltv), count(cltv)]
      FROM employee_facts
      UNION ALL
      SELECT 'collateral', count(*),
             [count(collateral_key), count(guarantor_fico), count(final_ltv)]
      FROM collateral
      UNION ALL
      SELECT 'review_afs', count(*),
             [count(account_no), count(formatted_no), count(orig_ltv), count(original_fico),
              count(current_fico), count(check_mark), count(period_suffix), count(loaded_at)]
      FROM review_afs
      UNION ALL
      SELECT 'review_ml', count(*),
             [count(account_no), count(original_ltv_used), count(original_fico),
              count(current_fico), count(checked), count(period_suffix), count(loaded_at)]
      FROM review_ml
      UNION ALL
      SELECT 'review_il', count(*),
             [count(account_no_0002), count(final_ltv), count(original_fico), count(current_fico),
              count(manually_checked), count(period_suffix), count(loaded_at)]
      FROM review_il)
