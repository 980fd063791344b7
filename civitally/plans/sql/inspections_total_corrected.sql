WITH lines (day, inspection_id, amount) AS (
    SELECT inspected_at::DATE, inspection_id, 0
    FROM {{inspection_pairs}}
    WHERE description NOT ILIKE '%###TEST###%'
    UNION ALL
    SELECT ledger_month, NULL, coalesce(amount, 0)
    FROM monthly_ledgers
    WHERE ledger = 'demolition_inspections' AND ledger_month IS NOT NULL
)
SELECT year(day) || ' Q' || quarter(day) AS yearqtr, count(DISTINCT inspection_id) AS inspections,
       sum(amount)::BIGINT AS ledger_amount,
       (count(DISTINCT inspection_id) + sum(amount))::BIGINT AS value
FROM lines
GROUP BY yearqtr
