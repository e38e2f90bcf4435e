-- uses: match_counts, lookup_rows
SELECT source_code, account_id, formatted_id, customer_key AS rewritten_key,
       fico AS guarantor_fico, ltv AS final_ltv
FROM match_counts
JOIN lookup_rows ON lookup_name = 'collateral' AND key_f = customer_key_f
WHERE is_commercial AND is_seven_form AND collateral_rows = 0
