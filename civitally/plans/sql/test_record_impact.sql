WITH counted (source, moment, case_id, is_test) AS (
    SELECT 'inspections', inspected_at, case_id, description ILIKE '%###TEST###%'
    FROM {{inspection_pairs}}
    UNION ALL
    SELECT 'hearings', event_at, case_id, description ILIKE '%###TEST###%' FROM {{hearings}}
)
SELECT source, year(moment) || ' Q' || quarter(moment) AS yearqtr, count(*) AS total_rows,
       count(*) FILTER (is_test) AS test_rows,
       count(DISTINCT case_id) FILTER (is_test) AS test_cases
FROM counted
GROUP BY ALL
