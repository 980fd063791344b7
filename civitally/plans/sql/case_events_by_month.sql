-- The exact counts among which the busiest cases are estimated.
SELECT date_trunc('month', event_at)::DATE AS month_start, case_id,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_events,
       count(*) AS events
FROM case_events
WHERE NOT is_deleted AND event_at IS NOT NULL AND case_id IS NOT NULL
GROUP BY month_start, case_id
