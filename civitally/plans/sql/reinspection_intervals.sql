WITH visits AS (
    SELECT council_district, inspected_at,
           inspected_at::DATE - lag(inspected_at::DATE) OVER w AS days
    FROM {{dated_visits}}
    JOIN {{enforcement_cases}} USING (case_id)
    WHERE description NOT ILIKE '%###TEST###%'
      AND inspected_at::DATE BETWEEN DATE '2010-01-01' AND DATE '2016-03-15'
    WINDOW w AS (PARTITION BY case_id ORDER BY inspected_at)
)
SELECT council_district, year(inspected_at) || ' Q' || quarter(inspected_at) AS yearqtr,
       count(*) AS reinspections,
       list_sort(list(days))[(count(*) * 50 + 99) // 100]::INTEGER AS p50_days,
       list_sort(list(days))[(count(*) * 90 + 99) // 100]::INTEGER AS p90_days
FROM visits
WHERE days > 0
GROUP BY council_district, yearqtr
