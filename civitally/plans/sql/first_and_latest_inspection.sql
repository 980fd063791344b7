WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY case_id) AS visits,
           row_number() OVER (PARTITION BY case_id ORDER BY inspected_at, inspection_id) AS place
    FROM {{dated_visits}}
)
SELECT c.case_id, coalesce(f.visits, 0) AS inspections,
       f.inspection_id AS first_inspection_id, f.inspected_at AS first_at,
       l.inspection_id AS latest_inspection_id, l.inspected_at AS latest_at
FROM cases c
LEFT JOIN (FROM ranked WHERE place = 1) f ON f.case_id = c.case_id
LEFT JOIN (FROM ranked WHERE place = visits) l ON l.case_id = c.case_id
WHERE NOT c.is_deleted
