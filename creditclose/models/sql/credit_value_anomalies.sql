-- uses: usable_book
WITH judged AS (
    FROM (SELECT source_code, account_id, category, coalesce(lien_position = 1, false) AS is_first,
                 unnest(['orig_ltv', 'orig_fico', 'curr_fico', 'score_change']) AS field_name,
                 CAST(unnest([orig_ltv, orig_fico, curr_fico, curr_fico - orig_fico])
                      AS DECIMAL(9, 4)) AS value
          FROM usable_book)
    WHERE value IS NOT NULL
), with_peers AS (
    SELECT *, count(*) OVER kind AS peer_count,
           quantile_disc(value, [0.25, 0.5, 0.75]) OVER kind AS q
    FROM judged
    WINDOW kind AS (PARTITION BY field_name, source_code, category, is_first)
)
SELECT source_code, account_id, category, field_name, value, peer_count, q[2] AS peer_median,
       (value - q[2]) / (greatest(q[3] - q[1], 5) / 1.349 * sqrt(1 + 8 / peer_count)) AS deviation
FROM with_peers
WHERE abs(deviation) > 3.5
