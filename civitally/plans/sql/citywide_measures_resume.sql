SELECT replace(measure, '_', '-') AS "index", yearqtr, value, count,
       CASE WHEN measure <= '6_3' THEN 1 ELSE 2 END AS attempt
FROM {{code_enforcement_report}}
UNION ALL
SELECT "index", yearqtr, value, count, 2 FROM {{avg_days_to_approve}}
