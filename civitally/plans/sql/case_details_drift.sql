WITH compared AS (
    SELECT case_id, first_inspection_at::DATE AS noted,
           (SELECT min(inspected_at)::DATE FROM {{dated_visits}} v
            WHERE v.case_id = d.case_id) AS actual
    FROM case_details d
)
SELECT *,
       CASE WHEN noted IS NULL THEN 'not_noted' WHEN actual IS NULL THEN 'no_inspection'
            ELSE 'different_day' END AS problem,
       (noted - actual)::INTEGER AS days_off
FROM compared
WHERE noted IS DISTINCT FROM actual
