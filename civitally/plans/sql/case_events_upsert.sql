SELECT * FROM case_events WHERE event_id NOT IN (SELECT event_id FROM case_event_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_op)
FROM {{winning_changes}}
WHERE change_op <> 'delete'
