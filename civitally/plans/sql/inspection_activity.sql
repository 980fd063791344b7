SELECT event_id, inspection_id, case_number, location, inspected_at, event_name
FROM {{inspection_pairs}}
