-- uses: keyed_loans
SELECT * FROM keyed_loans WHERE is_reported AND date_key = 20171231
