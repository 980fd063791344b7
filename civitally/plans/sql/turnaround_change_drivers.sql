WITH work ("index", quarter, segment, days) AS (
    SELECT '6-1', date_trunc('quarter', inspection_completed), council_district, age_in_days
    FROM {{first_inspections}}
    LEFT JOIN case_details USING (case_id)
    UNION ALL
    SELECT '19-1', date_trunc('quarter', issued_at), permit_type, days_to_approve
    FROM {{staff_permits}}
),
sides AS (
    SELECT *, true AS is_now FROM work
    UNION ALL
    SELECT * REPLACE (quarter + INTERVAL 3 MONTH AS quarter), false FROM work
),
segments AS (
    SELECT "index", year(quarter) || ' Q' || quarter(quarter) AS yearqtr, segment,
           count(*) FILTER (is_now) / nullif(sum(count(*) FILTER (is_now)) OVER period, 0) AS share,
           count(*) FILTER (NOT is_now) / nullif(sum(count(*) FILTER (NOT is_now)) OVER period, 0)
               AS previous_share,
           avg(days) FILTER (is_now) AS mean_days,
           avg(days) FILTER (NOT is_now) AS previous_mean_days
    FROM sides
    GROUP BY "index", quarter, segment
    WINDOW period AS (PARTITION BY "index", quarter)
)
SELECT *, (share - previous_share) * list_avg([mean_days, previous_mean_days]) AS mix_effect,
       coalesce(mean_days - previous_mean_days, 0) * (share + previous_share) / 2 AS speed_effect
FROM segments
WHERE share IS NOT NULL AND previous_share IS NOT NULL
