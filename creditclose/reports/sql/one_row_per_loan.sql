-- uses: loan_books
SELECT * EXCLUDE (date_key) FROM loan_books WHERE date_key = 20171231
