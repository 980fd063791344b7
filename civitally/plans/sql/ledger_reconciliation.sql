WITH lines (ledger, day, in_ledger, amount) AS (
    SELECT ledger, ledger_month, true, amount
    FROM monthly_ledgers
    WHERE ledger IN ('demolition_inspections', 'lien_waivers')
    UNION ALL
    SELECT 'demolition_inspections', inspected_at::DATE, false, 0 FROM {{inspection_pairs}}
    UNION ALL
    SELECT 'lien_waivers', event_at::DATE, false, 0 FROM {{hearings}} WHERE complies
)
SELECT ledger, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (NOT in_ledger) AS database_rows,
       count(*) FILTER (in_ledger) AS ledger_rows,
       CASE WHEN bool_or(in_ledger) AND count(amount) = count(*) THEN sum(amount)::BIGINT END
           AS amount
FROM lines
WHERE day IS NOT NULL
GROUP BY ledger, month_start
