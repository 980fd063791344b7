-- The newest change of each event.
SELECT *
FROM case_event_changes
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY change_id DESC) = 1
