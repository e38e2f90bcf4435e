-- uses: matched_loans
SELECT * REPLACE (coalesce(orig_ltv, review_orig_ltv) AS orig_ltv,
                  coalesce(orig_fico, review_orig_fico) AS orig_fico,
                  coalesce(curr_fico, review_curr_fico) AS curr_fico)
FROM matched_loans
