-- Real permits of any division, issued on or after their filing day, with their route.
SELECT p.*, d.* EXCLUDE (permit_id),
       date_diff('day', p.filed_at::DATE, d.issued_at::DATE)::INTEGER AS days,
       CASE WHEN EXISTS (FROM permit_meetings m
                         WHERE m.permit_id = p.permit_id AND NOT m.is_deleted)
            THEN 'meeting'
            WHEN EXISTS (FROM permit_events e
                         WHERE e.permit_id = p.permit_id AND NOT e.is_deleted
                           AND lower(rtrim(e.event_name, ' ')) = 'returned for revision')
            THEN 'revision'
            ELSE 'staff' END AS route
FROM permits p
JOIN permit_details d ON d.permit_id = p.permit_id
WHERE NOT p.is_deleted
  AND p.description NOT ILIKE '%###TEST###%'
  AND d.issued_at::DATE >= p.filed_at::DATE
  AND p.permit_id IN (SELECT permit_id FROM {{permit_issues}})
