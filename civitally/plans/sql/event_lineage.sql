-- Walks down from the roots, so events on or below a loop are never reached.
WITH RECURSIVE descent AS (
    SELECT e.event_id, e.event_id AS root_event_id, 0 AS depth,
           i.inspection_id AS origin_inspection_id
    FROM case_events e
    LEFT JOIN inspections i ON i.inspection_id = CASE WHEN e.spawn_type = 1 THEN e.spawn_id END
    WHERE NOT EXISTS (FROM case_events p WHERE p.event_id = e.spawn_id AND e.spawn_type = 2)
    UNION ALL
    SELECT e.event_id, d.root_event_id, d.depth + 1, d.origin_inspection_id
    FROM descent d
    JOIN case_events e ON e.spawn_id = d.event_id AND e.spawn_type = 2
)
SELECT event_id, root_event_id, depth, origin_inspection_id
FROM case_events
LEFT JOIN descent USING (event_id)
