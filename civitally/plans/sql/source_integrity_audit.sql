WITH followed (link, parent_key, found, deleted) AS (
    SELECT 1, c.case_id, p.case_id, p.is_deleted
    FROM inspections c LEFT JOIN cases p USING (case_id)
    UNION ALL
    SELECT 2, c.case_id, p.case_id, p.is_deleted
    FROM case_events c LEFT JOIN cases p USING (case_id)
    UNION ALL
    SELECT 3, c.case_id, p.case_id, p.is_deleted
    FROM case_details c LEFT JOIN cases p USING (case_id)
    UNION ALL
    SELECT 4, c.permit_id, p.permit_id, p.is_deleted
    FROM permit_details c LEFT JOIN permits p USING (permit_id)
    UNION ALL
    SELECT 5, c.permit_id, p.permit_id, p.is_deleted
    FROM permit_events c LEFT JOIN permits p USING (permit_id)
    UNION ALL
    SELECT 6, c.permit_id, p.permit_id, p.is_deleted
    FROM permit_meetings c LEFT JOIN permits p USING (permit_id)
    UNION ALL
    SELECT 7, c.event_type_id, p.event_type_id, false
    FROM case_events c LEFT JOIN event_types p USING (event_type_id)
    UNION ALL
    SELECT 8, c.spawn_id, p.inspection_id, p.is_deleted
    FROM case_events c LEFT JOIN inspections p ON p.inspection_id = c.spawn_id
    WHERE c.spawn_type = 1
    UNION ALL
    SELECT 9, c.spawn_id, p.event_id, p.is_deleted
    FROM case_events c LEFT JOIN case_events p ON p.event_id = c.spawn_id WHERE c.spawn_type = 2
),
links (link, child_table, parent_table) AS (
    VALUES (1, 'inspections', 'cases'), (2, 'case_events', 'cases'), (3, 'case_details', 'cases'),
           (4, 'permit_details', 'permits'), (5, 'permit_events', 'permits'),
           (6, 'permit_meetings', 'permits'), (7, 'case_events', 'event_types'),
           (8, 'case_events', 'inspections'), (9, 'case_events', 'case_events')
)
SELECT child_table, parent_table,
       count(f.link) AS checked,
       count(f.link) - count(parent_key) AS null_keys,
       count(parent_key) - count(found) AS orphans,
       count(*) FILTER (deleted) AS deleted_parents
FROM links l
LEFT JOIN followed f ON f.link = l.link
GROUP BY ALL
