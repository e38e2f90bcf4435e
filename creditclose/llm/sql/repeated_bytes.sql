WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), strings AS (
    SELECT doc_id, place, bytes[place + 1 : place + 100] AS string
    FROM (SELECT *, unnest(range(octet_length(bytes))) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, hex(string[1 : 1]) AS byte,
           octet_length(string) = 100
               AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS lost
    FROM judged
), runs AS (
    SELECT *, lost AND NOT lag(lost, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (lost) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT lost), '')))
           AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
