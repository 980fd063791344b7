SELECT inspection_id, event_id, inspected_at FROM {{inspection_pairs}}
