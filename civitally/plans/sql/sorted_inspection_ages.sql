-- The ages, in order, from which the quantiles of each quarter and of all quarters are estimated.
SELECT coalesce(yearqtr, 'all') AS yearqtr, list(age_in_days ORDER BY age_in_days) AS ages
FROM (SELECT *, year(inspection_completed) || ' Q' || quarter(inspection_completed) AS yearqtr
      FROM {{first_inspections}})
GROUP BY ROLLUP (yearqtr)
