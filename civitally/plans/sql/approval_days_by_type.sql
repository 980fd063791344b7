SELECT year(issued_at)::INTEGER AS issue_year, permit_type, count(*) AS permits,
       avg(days) AS mean_days,
       list_sort(list(days))[(count(*) * 50 + 99) // 100] AS p50_days,
       list_sort(list(days))[(count(*) * 90 + 99) // 100] AS p90_days,
       avg((days <= 7)::INTEGER) AS within_week
FROM {{issued_permits}}
WHERE route = 'staff' AND lower(rtrim(division, ' ')) = 'hdlc'
GROUP BY issue_year, permit_type
