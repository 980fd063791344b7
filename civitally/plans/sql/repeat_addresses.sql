SELECT council_district,
       (row_number() OVER (PARTITION BY council_district ORDER BY count(*) DESC, address))::INTEGER
           AS place,
       address, count(*) AS cases, count(*) FILTER (NOT is_closed) AS open_cases,
       min(filed_at)::DATE AS first_filed, max(filed_at)::DATE AS last_filed
FROM {{addressed_cases}}
LEFT JOIN case_details USING (case_id)
WHERE division_id = 3 AND address IS NOT NULL
GROUP BY council_district, address
HAVING count(*) >= 2
QUALIFY place <= 20
