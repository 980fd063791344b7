WITH counted AS (
    SELECT *, (SELECT count(*) FROM {{permit_issues}} i
               WHERE i.permit_id = p.permit_id) AS issue_events
    FROM permits p
)
SELECT p.permit_id,
       CASE WHEN coalesce(p.is_deleted, true) THEN 'deleted'
            WHEN d.permit_id IS NULL THEN 'no_details'
            WHEN lower(rtrim(d.division, ' ')) IS DISTINCT FROM 'hdlc' THEN 'other_division'
            WHEN p.description IS NULL THEN 'no_description'
            WHEN p.description ILIKE '%###TEST###%' THEN 'test_record'
            WHEN p.issue_events = 0 THEN 'not_issued'
            WHEN p.permit_id IN (SELECT permit_id FROM permit_meetings WHERE NOT is_deleted)
            THEN 'meeting'
            WHEN p.permit_id IN (SELECT permit_id FROM permit_events WHERE NOT is_deleted
                                 AND lower(rtrim(event_name, ' ')) = 'returned for revision')
            THEN 'revision'
            WHEN p.filed_at IS NULL OR d.issued_at IS NULL THEN 'undated'
            WHEN d.issued_at::DATE < p.filed_at::DATE THEN 'negative_days'
            ELSE 'kept' END AS reason,
       p.issue_events
FROM counted p
LEFT JOIN permit_details d ON d.permit_id = p.permit_id
