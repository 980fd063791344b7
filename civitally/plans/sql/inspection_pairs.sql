-- Reported inspections, once for each event that they gave rise to.
SELECT e.event_id, e.event_name, i.inspection_id, i.inspected_at, c.*
FROM inspections i
JOIN cases c ON c.case_id = i.case_id
JOIN case_events e ON e.spawn_id = i.inspection_id AND e.spawn_type = 1
WHERE i.is_complete AND NOT i.is_deleted AND NOT e.is_deleted
  AND NOT c.is_deleted AND c.division_id = 3 AND NOT ends_with(lower(c.description), '###test###$')
  AND i.inspected_at BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2016-03-15'
