-- What the monthly sketches estimate.
SELECT grain, date_trunc(grain, event_at)::DATE AS period_start, count(*) AS events,
       count(DISTINCT case_id) AS active_cases
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM case_events)
WHERE is_complete AND NOT is_deleted AND event_at IS NOT NULL AND case_id IS NOT NULL
GROUP BY ALL
