-- Every non-empty data line with its cells, and the reason if it is refused.
WITH lines AS (
    SELECT sheet_id, list_code, period_suffix, unnest(parts) AS raw_line,
           CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                        AS parts
          FROM review_sheets)
), split AS (
    SELECT *,
           if(regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*'),
              [nullif(if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2]), '')
               FOR cell IN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),')],
              NULL) AS cells
    FROM lines
), layouts (list_code, wanted) AS (
    VALUES ('AFS', ['ACCOUNT #', 'BISYS #', 'ORIG LTV', 'ORIGINAL FICO', 'CURRENT FICO', 'CHECK']),
           ('ML', ['ACCOUNT #', 'ACCOUNT #', 'ORIGINAL LTV USED', 'ORIGINAL FICO', 'CURRENT FICO',
                   'CHECKED']),
           ('IL', ['ACCOUNT NO# (0002)', 'ACCOUNT NO# (0002)', 'FINAL LTV', 'ORIGINAL FICO',
                   'CURRENT FICO', 'MANUALLY CHECKED?'])
), headers AS (
    SELECT sheet_id, len(cells) AS width,
           [list_position([upper(cell) FOR cell IN cells], title) FOR title IN wanted] AS places
    FROM split LEFT JOIN layouts USING (list_code)
    WHERE line_no = 1
)
SELECT sheet_id, line_no, list_code, period_suffix, raw_line,
       [cells[place] FOR place IN places] AS fields,
       CASE WHEN coalesce(list_count(places), 0) < 6 THEN 'header'
            WHEN len(cells) IS DISTINCT FROM width THEN 'cells'
            WHEN fields[1] IS NULL THEN 'account'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{1,5}(\.[0-9]{1,4})?') THEN 'orig_ltv'
            WHEN NOT regexp_full_match(fields[4], '[0-9]{1,4}') THEN 'orig_fico'
            WHEN NOT regexp_full_match(fields[5], '[0-9]{1,4}') THEN 'curr_fico' END AS reason
FROM split JOIN headers USING (sheet_id)
WHERE line_no > 1 AND raw_line <> ''
