-- uses: conform_afs, conform_ml, conform_il
SELECT *, upper(rtrim(account_id, ' ')) AS key_f
FROM (FROM conform_afs UNION ALL FROM conform_ml UNION ALL FROM conform_il)
