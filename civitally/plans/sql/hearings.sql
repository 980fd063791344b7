-- Reported hearings with their case and its details.
SELECT h.event_id, h.event_at, h.status, h.complies, c.*, d.* EXCLUDE (case_id),
       year(h.event_at) || ' Q' || quarter(h.event_at) AS yearqtr,
       coalesce(h.event_at = min(h.event_at) OVER (PARTITION BY c.case_id), true) AS is_initial,
       coalesce(nullif(lower(trim(h.status, ' ')), ''), 'unknown') AS judgment
FROM {{hearing_events}} h
JOIN cases c ON c.case_id = h.case_id
JOIN case_details d ON d.case_id = h.case_id
WHERE NOT c.is_deleted AND c.division_id = 3
