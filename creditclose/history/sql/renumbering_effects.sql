-- uses: latest_loan_months, keyed_loans, lookup_rows
WITH changes AS (
    SELECT *, formatted_id AS new_id, lag(formatted_id) OVER timeline AS old_id,
           CASE WHEN category IN ('COMMERCIAL REAL ESTATE MTGS', 'MULTIFAMILY MTGS 5+ UNITS') THEN 1
                WHEN lien_position = 1 THEN 2 ELSE 3 END AS kind
    FROM latest_loan_months
    WHERE source_code IN ('AFS', 'ML', 'IL')
    WINDOW timeline AS (PARTITION BY source_code, account_id ORDER BY date_key)
    QUALIFY loan_status = 'OPEN' AND row_number() OVER timeline > 1
        AND upper(rtrim(old_id, ' ')) IS DISTINCT FROM upper(rtrim(new_id, ' '))
), offers AS (
    -- What each id gives to a commercial loan, a first lien and any other loan.
    SELECT formatted_id AS id, [min(coalesce(c.fico, o.fico)), min(o.fico), min(o.fico)] AS scores,
           [max(c.ltv), max(if(e.key_f IS NULL, f.ltv, e.ltv)),
            max(if(e.key_f IS NULL, f.cltv, e.cltv))] AS ratios
    FROM (SELECT DISTINCT formatted_id, customer_key_f, loan_key_f, collateral_key_f
          FROM keyed_loans)
    LEFT JOIN lookup_rows AS o ON o.lookup_name = 'origination' AND o.key_f = customer_key_f
    LEFT JOIN lookup_rows AS e ON e.lookup_name = 'employee_facts' AND e.key_f = customer_key_f
    LEFT JOIN lookup_rows AS f ON f.lookup_name = 'loan_facts' AND f.key_f = loan_key_f
    LEFT JOIN lookup_rows AS c ON c.lookup_name = 'collateral' AND c.key_f = collateral_key_f
    GROUP BY id
)
SELECT date_key, source_code, account_id, old_id, new_id,
       was.scores[kind] AS old_orig_fico, now.scores[kind] AS new_orig_fico,
       was.ratios[kind] AS old_orig_ltv, now.ratios[kind] AS new_orig_ltv,
       old_orig_fico IS DISTINCT FROM new_orig_fico OR old_orig_ltv IS DISTINCT FROM new_orig_ltv
           AS values_differ
FROM changes
LEFT JOIN offers AS was ON was.id = old_id
LEFT JOIN offers AS now ON now.id = new_id
