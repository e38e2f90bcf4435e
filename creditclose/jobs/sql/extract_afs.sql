-- uses: reviewed_loan_extracts
SELECT * EXCLUDE (extract_name) FROM reviewed_loan_extracts WHERE extract_name = 'AFS'
