SELECT * FROM loans WHERE date_key = 20171231
