WITH done AS (FROM case_events WHERE is_complete AND NOT is_deleted AND case_id IS NOT NULL),
last_at_instant AS (
    FROM done
    WHERE event_at IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY case_id, event_at)
)
SELECT e.event_id, e.case_id, p.event_id AS previous_event_id, p.status AS previous_status,
       (e.event_at::DATE - p.event_at::DATE)::INTEGER AS gap_days
FROM done e
ASOF LEFT JOIN last_at_instant p ON p.case_id = e.case_id AND p.event_at < e.event_at
