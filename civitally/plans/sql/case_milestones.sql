SELECT case_id, filed_at::DATE AS filed_on, inspected_on, heard_on, complied_on,
       coalesce(visits, 0) AS inspections, coalesce(heard, 0) AS hearings,
       CASE WHEN complied_on IS NOT NULL THEN 'complied' WHEN heard > 0 THEN 'heard'
            WHEN visits > 0 THEN 'inspected' ELSE 'filed' END AS stage
FROM {{enforcement_cases}}
LEFT JOIN (SELECT case_id, min(inspected_at)::DATE AS inspected_on, count(*) AS visits
           FROM {{dated_visits}}
           GROUP BY case_id) USING (case_id)
LEFT JOIN (SELECT case_id, min(event_at::DATE) AS heard_on,
                  min(event_at::DATE) FILTER (complies) AS complied_on, count(*) AS heard
           FROM {{hearing_events}}
           WHERE event_at IS NOT NULL
           GROUP BY case_id) USING (case_id)
