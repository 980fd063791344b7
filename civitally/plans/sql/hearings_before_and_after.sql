-- The reported hearings without and with the change log, each with its predecessor's time.
WITH events AS (
    SELECT false AS is_after, * FROM case_events
    UNION ALL BY NAME SELECT true AS is_after, * FROM {{case_events_upsert}}
)
SELECT is_after, event_id, case_id, event_at, status,
       max(event_at) OVER (PARTITION BY is_after, case_id ORDER BY event_at NULLS FIRST
                           RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous_at
FROM events
WHERE is_complete AND NOT is_deleted
  AND event_type_id IN (SELECT event_type_id FROM event_types WHERE category = 3)
  AND case_id IN (SELECT case_id FROM cases JOIN case_details USING (case_id)
                  WHERE NOT is_deleted AND division_id = 3)
