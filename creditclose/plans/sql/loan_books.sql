-- One record per loan and month-end.
-- uses: filled_loans
SELECT date_key, source_f AS source_code, account_f AS account_id, category_f AS category,
       orig_balance, lien_position, orig_date, orig_ltv, orig_fico, curr_fico, included,
       count(*) OVER (PARTITION BY date_key, source_f, account_f) AS report_rows
FROM filled_loans
WHERE account_f IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date_key, source_f, account_f
    ORDER BY if(orig_ltv IS NULL, 1, 0) + if(orig_fico IS NULL, 1, 0) + if(curr_fico IS NULL, 1, 0),
             orig_ltv DESC NULLS LAST, orig_fico NULLS LAST, curr_fico NULLS LAST,
             category_f NULLS LAST, orig_balance NULLS LAST, lien_position NULLS LAST,
             orig_date NULLS LAST, included) = 1
