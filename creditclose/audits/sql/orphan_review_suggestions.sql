-- Compares every account with every key, from the first position at which the two differ.
-- uses: review_entries, keyed_loans, open_loans
WITH accounts AS (
    SELECT DISTINCT key_f AS a
    FROM review_entries ANTI JOIN keyed_loans ON review_key_f = key_f
    WHERE period_suffix = '123117' AND key_f IS NOT NULL
), compared AS (
    SELECT a, k,
           [i FOR i IN range(1, greatest(length(a), length(k)) + 1) IF a[i] <> k[i]][1] AS p
    FROM accounts
    JOIN (SELECT DISTINCT review_key_f AS k FROM open_loans) ON abs(length(a) - length(k)) <= 1
    WHERE length(a) < 8 OR a[:3] = k[:3] OR a[-3:] = k[-3:]
), edits AS (
    SELECT a AS review_account, k AS suggested_key,
           CASE WHEN a[p:] = k[p + 1:] AND length(a) < length(k) THEN 'insert'
                WHEN a[p + 1:] = k[p:] AND length(a) > length(k) THEN 'delete'
                WHEN length(a) <> length(k) THEN NULL
                WHEN a[p + 1:] = k[p + 1:] THEN 'replace'
                WHEN a[p] = k[p + 1] AND a[p + 1] = k[p] AND a[p + 2:] = k[p + 2:] THEN 'swap'
           END AS edit_kind
    FROM compared
)
SELECT *, count(*) OVER (PARTITION BY review_account) AS candidates
FROM edits
WHERE edit_kind IS NOT NULL
