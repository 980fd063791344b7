WITH run_dates AS (
    SELECT last_day(make_date(2015, m::INTEGER, 1)) AS run_date FROM range(1, 13) t(m)
)
SELECT run_date, year(inspection_completed) || ' Q' || quarter(inspection_completed) AS yearqtr,
       avg(age_in_days) AS value, count(*) AS count
FROM run_dates
JOIN {{first_inspections}} ON inspection_completed <= run_date
GROUP BY ALL
