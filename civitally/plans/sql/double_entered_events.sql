SELECT event_id, case_id, min(event_id) OVER same AS kept_event_id, count(*) OVER same AS copies
FROM case_events
WHERE NOT is_deleted AND case_id IS NOT NULL AND event_type_id IS NOT NULL AND event_at IS NOT NULL
WINDOW same AS (PARTITION BY case_id, event_type_id, event_at, status, spawn_type, spawn_id)
QUALIFY event_id > kept_event_id
