-- uses: keyed_loans, month_ends
WITH scores AS (
    SELECT source_f, account_f, date_key, month_no,
           first(curr_fico ORDER BY loaded_at DESC, curr_fico) AS score
    FROM keyed_loans JOIN month_ends USING (date_key)
    WHERE is_reported AND account_f IS NOT NULL AND curr_fico BETWEEN 300 AND 850
    GROUP BY source_f, account_f, date_key, month_no
)
SELECT c.source_f AS source_code, c.account_f AS account_id, c.date_key, p.score AS prev_fico,
       c.score AS curr_fico
FROM scores AS c
JOIN scores AS p
    ON p.source_f = c.source_f AND p.account_f = c.account_f AND p.month_no = c.month_no - 1
WHERE p.score - c.score >= 50
