-- uses: filter_open
SELECT * FROM filter_open
WHERE date_key = 20171231 AND upper(rtrim(source_code, ' ')) IN ('AFS', 'ML', 'IL')
