SELECT c.case_id,
       CASE WHEN coalesce(c.is_deleted, true) THEN 'deleted'
            WHEN c.division_id IS DISTINCT FROM 3 THEN 'other_division'
            WHEN c.description IS NULL THEN 'no_description'
            WHEN c.description ILIKE '%###TEST###%' THEN 'test_record'
            WHEN v.case_id IS NULL THEN 'not_inspected'
            WHEN c.filed_at IS NULL OR v.any_undated THEN 'undated'
            WHEN v.first_on < c.filed_at::DATE THEN 'negative_age'
            WHEN c.filed_at::DATE < DATE '2010-01-01' THEN 'filed_too_early'
            WHEN v.first_on > DATE '2016-03-15' THEN 'inspected_too_late'
            ELSE 'kept' END AS reason,
       coalesce(v.visits, 0) AS visits
FROM cases c
LEFT JOIN (SELECT case_id, count(*) AS visits, bool_or(inspected_at IS NULL) AS any_undated,
                  min(inspected_at)::DATE AS first_on
           FROM inspections
           WHERE is_complete AND NOT is_deleted
           GROUP BY case_id) v ON v.case_id = c.case_id
