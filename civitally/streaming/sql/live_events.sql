SELECT event_id, e.* EXCLUDE (event_id), change_id, e.event_id IS NOT NULL AS is_present
FROM {{case_events_upsert}} e
FULL JOIN {{winning_changes}} USING (event_id)
