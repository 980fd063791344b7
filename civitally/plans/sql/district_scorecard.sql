WITH inspected AS (
    SELECT council_district,
           year(inspection_completed) || ' Q' || quarter(inspection_completed) AS yearqtr,
           count(*) AS cases, avg(age_in_days) AS mean_age
    FROM {{first_inspections}}
    LEFT JOIN case_details USING (case_id)
    GROUP BY ALL
),
heard AS (
    SELECT council_district, yearqtr, count(*) FILTER (is_initial) AS initial,
           count(*) FILTER (complies) AS complying
    FROM {{hearings}}
    WHERE event_at IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(i.council_district, h.council_district) AS council_district,
       coalesce(i.yearqtr, h.yearqtr) AS yearqtr,
       coalesce(cases, 0) AS inspected_cases, mean_age,
       coalesce(initial, 0) AS initial_hearings, coalesce(complying, 0) AS compliance_hearings
FROM inspected i
FULL JOIN heard h ON h.council_district IS NOT DISTINCT FROM i.council_district
                 AND h.yearqtr = i.yearqtr
