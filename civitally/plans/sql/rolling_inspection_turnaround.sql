WITH days AS (
    SELECT unnest(generate_series(DATE '2010-01-01', DATE '2016-03-15', INTERVAL 1 DAY))::DATE
               AS report_date
)
SELECT report_date, count(case_id) AS cases, avg(age_in_days) AS mean_age,
       avg((age_in_days <= 30)::INTEGER) AS within_30_days
FROM days
LEFT JOIN {{first_inspections}} ON inspection_completed BETWEEN report_date - 89 AND report_date
GROUP BY report_date
