WITH done AS (
    SELECT event_at, category, case_id, unnest(['month', 'quarter', 'year']) AS grain
    FROM case_events
    LEFT JOIN event_types USING (event_type_id)
    WHERE is_complete AND NOT is_deleted AND event_at IS NOT NULL
)
SELECT grain, date_trunc(grain, event_at)::DATE AS period_start, category,
       count(*) AS events, count(DISTINCT case_id) AS cases
FROM done
GROUP BY ALL
