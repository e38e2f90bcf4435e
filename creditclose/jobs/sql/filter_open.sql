SELECT * FROM loans WHERE upper(rtrim(loan_status, ' ')) = 'OPEN'
