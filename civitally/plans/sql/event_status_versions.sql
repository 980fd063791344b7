WITH entries AS (
    SELECT DISTINCT event_id, change_id, changed_at,
           CASE WHEN change_op <> 'delete' THEN struct_pack(status, is_complete, is_deleted) END
               AS state
    FROM case_event_changes
    UNION ALL
    SELECT event_id, NULL, NULL, struct_pack(status, is_complete, is_deleted) FROM case_events
),
starts AS (
    SELECT *
    FROM entries
    QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY event_id ORDER BY change_id NULLS FIRST)
),
spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY event_id ORDER BY change_id NULLS FIRST)
               AS valid_to
    FROM starts
)
SELECT event_id,
       (row_number() OVER (PARTITION BY event_id ORDER BY change_id NULLS FIRST))::INTEGER
           AS version,
       state.status, state.is_complete, state.is_deleted, changed_at AS valid_from, valid_to
FROM spans
WHERE state IS NOT NULL
