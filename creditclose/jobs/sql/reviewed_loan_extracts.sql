-- uses: month_end_reconciliation
SELECT upper(rtrim(source_code, ' ')) AS extract_name, *
FROM month_end_reconciliation
WHERE included = 'Y'
