-- uses: filled_loans
SELECT * EXCLUDE (already_listed),
       concat_ws(',', if(orig_ltv IS NULL, 'orig_ltv', NULL),
                 if(orig_fico IS NULL, 'orig_fico', NULL),
                 if(curr_fico IS NULL, 'curr_fico', NULL)) AS missing_fields,
       already_listed
FROM (SELECT source_f AS source_code, account_f AS account_id, formatted_f AS formatted_id,
             max(orig_ltv) AS orig_ltv, min(orig_fico) AS orig_fico, min(curr_fico) AS curr_fico,
             bool_or(included = 'Y') AS already_listed
      FROM filled_loans
      WHERE date_key = 20171231 AND account_f IS NOT NULL
      GROUP BY source_f, account_f, formatted_f)
WHERE missing_fields <> ''
