-- uses: month_end_reconciliation
SELECT rank() OVER (ORDER BY upper(rtrim(source_code, ' ')),
                             upper(rtrim(category, ' ')) NULLS FIRST,
                             orig_ltv DESC NULLS LAST) AS report_rank, *
FROM month_end_reconciliation
