-- The settled versions in which a loan of a reported source is open.
-- uses: latest_loan_months, month_ends
SELECT l.*, m.month_no,
       CASE WHEN curr_fico BETWEEN 300 AND 619 THEN '300-619'
            WHEN curr_fico BETWEEN 620 AND 679 THEN '620-679'
            WHEN curr_fico BETWEEN 680 AND 739 THEN '680-739'
            WHEN curr_fico BETWEEN 740 AND 850 THEN '740-850'
            ELSE 'unknown' END AS band
FROM latest_loan_months AS l
JOIN month_ends AS m USING (date_key)
WHERE source_code IN ('AFS', 'ML', 'IL') AND loan_status = 'OPEN'
