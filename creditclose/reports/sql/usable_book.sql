-- The book with implausible scores and ratios blanked.
-- uses: one_row_per_loan
SELECT * REPLACE (if(orig_ltv BETWEEN 2 AND 200, orig_ltv, NULL) AS orig_ltv,
                  if(orig_fico BETWEEN 300 AND 850, orig_fico, NULL) AS orig_fico,
                  if(curr_fico BETWEEN 300 AND 850, curr_fico, NULL) AS curr_fico)
FROM one_row_per_loan
