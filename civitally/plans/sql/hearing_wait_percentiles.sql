SELECT year(hearing_date) || ' Q' || quarter(hearing_date) AS yearqtr,
       last_hearing IS NULL AS is_initial,
       count(*) AS hearings, avg(days_to_hearing) AS mean_days,
       list_sort(list(days_to_hearing))[(count(*) * 50 + 99) // 100] AS p50_days,
       list_sort(list(days_to_hearing))[(count(*) * 90 + 99) // 100] AS p90_days,
       max(days_to_hearing) AS max_days
FROM {{hearing_history}}
WHERE days_to_hearing >= 0
GROUP BY yearqtr, is_initial
