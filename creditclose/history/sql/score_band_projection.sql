-- uses: score_band_migration, open_months
WITH RECURSIVE states (band) AS (
    VALUES ('300-619'), ('620-679'), ('680-739'), ('740-850'), ('unknown'), ('gone')
), pooled AS (
    SELECT from_band, to_band, sum(loan_count) AS moves
    FROM score_band_migration
    WHERE date_key < 20171231
    GROUP BY from_band, to_band
), rates AS (
    SELECT from_band, to_band, moves / sum(moves) OVER (PARTITION BY from_band) AS rate FROM pooled
    UNION ALL
    SELECT band, band, if(band IN (SELECT from_band FROM pooled), 0, 1) FROM states
), mixes AS (
    SELECT 0 AS months_ahead, band AS score_band, CAST(count(date_key) AS DOUBLE) AS expected_loans
    FROM states LEFT JOIN (FROM open_months WHERE date_key = 20171231) USING (band)
    GROUP BY band
    UNION ALL
    SELECT months_ahead + 1, to_band, sum(expected_loans * rate)
    FROM mixes JOIN rates ON from_band = score_band
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_band
)
SELECT * FROM mixes
