WITH aged AS (
    SELECT council_district, DATE '2016-03-15' - filed_at::DATE AS age,
           EXISTS (FROM case_events e
                   WHERE e.case_id = c.case_id AND e.is_complete AND NOT e.is_deleted
                     AND DATE '2016-03-15' - e.event_at::DATE BETWEEN 0 AND 180) AS is_active
    FROM {{enforcement_cases}} c
    WHERE NOT is_closed AND filed_at::DATE <= DATE '2016-03-15'
)
SELECT council_district,
       CASE WHEN age > 365 THEN 'over 365' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
            ELSE '0-30' END AS age_band,
       count(*) AS open_cases, count(*) FILTER (age > 180 AND NOT is_active) AS stalled_cases,
       max(age)::INTEGER AS oldest_days
FROM aged
GROUP BY ALL
