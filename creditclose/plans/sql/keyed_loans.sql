-- Every ledger row with its keys. A name ending in _f is the folded form of a column.
SELECT *,
       upper(rtrim(source_code, ' ')) AS source_f,
       upper(rtrim(account_id, ' ')) AS account_f,
       upper(rtrim(formatted_id, ' ')) AS formatted_f,
       upper(rtrim(category, ' ')) AS category_f,
       upper(rtrim(loan_status, ' ')) AS status_f,
       formatted_id LIKE '___7%' AS is_seven_form,
       right(formatted_id, 8) AS collateral_key,
       if(is_seven_form, '0' || formatted_id[4:9] || right(formatted_id, 1), collateral_key)
           AS customer_key,
       if(is_seven_form, formatted_id[1:2] || '-' || customer_key, formatted_id) AS loan_key,
       if(source_f = 'AFS', account_id, formatted_id) AS review_key,
       upper(rtrim(collateral_key, ' ')) AS collateral_key_f,
       upper(rtrim(customer_key, ' ')) AS customer_key_f,
       upper(rtrim(loan_key, ' ')) AS loan_key_f,
       upper(rtrim(review_key, ' ')) AS review_key_f,
       coalesce(source_f IN ('AFS', 'ML', 'IL'), false) AS in_sources,
       coalesce(in_sources AND status_f = 'OPEN', false) AS is_reported,
       coalesce(category_f IN ('COMMERCIAL REAL ESTATE MTGS', 'MULTIFAMILY MTGS 5+ UNITS'), false)
           AS is_commercial,
       category_f IN ('COMMERCIAL REAL ESTATE MTGS', 'CONSTRUCTION LOANS',
                      'HOME EQUITY LINES OF CREDIT', 'INVESTOR', 'LOANS HELD FOR SALE',
                      'MF / COMM''L CONSTRUCTION', 'MULTIFAMILY MTGS 5+ UNITS',
                      'SFR CONSTRUCTION LOANS', 'SINGLE FAMILY MTGS 1-4 UNITS') AS is_real_estate
FROM loans
