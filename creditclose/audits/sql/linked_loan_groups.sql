-- uses: keyed_loans
WITH RECURSIVE holdings AS (
    SELECT DISTINCT [source_f, account_f] AS loan,
           if(length(customer_key_f) = 8 AND customer_key_f <> '00000000', [customer_key_f], NULL)
               AS held
    FROM keyed_loans
    WHERE in_sources AND account_f IS NOT NULL
), steps AS (
    SELECT loan AS here, held AS there FROM holdings WHERE held IS NOT NULL
    UNION ALL SELECT held, loan FROM holdings WHERE held IS NOT NULL
), reach AS (
    -- A loan that shares a key with a smaller one cannot name a group, so no walk starts there.
    SELECT loan AS origin, loan AS node
    FROM (SELECT loan, if(held IS NULL, loan, min(loan) OVER (PARTITION BY held)) AS smallest
          FROM holdings)
    GROUP BY loan
    HAVING min(smallest) = loan
    UNION
    SELECT origin, there FROM reach JOIN steps ON here = node
), heads AS (
    SELECT node, min(origin) AS head FROM reach WHERE len(node) = 2 GROUP BY node
)
SELECT node[1] AS source_code, node[2] AS account_id, head[1] AS group_source,
       head[2] AS group_account, count(*) OVER (PARTITION BY head) AS group_size
FROM heads
