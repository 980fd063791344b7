-- Hearings that were held, whatever the state of their case.
SELECT e.*, coalesce(e.status ILIKE '%compli%' OR e.status ILIKE '%abate%', false) AS complies
FROM case_events e
JOIN event_types t USING (event_type_id)
WHERE t.category = 3 AND e.is_complete AND NOT e.is_deleted
