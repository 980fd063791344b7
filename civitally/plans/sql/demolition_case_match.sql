WITH sites AS (
    SELECT DISTINCT lower(regexp_replace(trim(address, ' '), ' +', ' ', 'g')) AS address, start_date
    FROM {{parsed_demolitions}}
    WHERE trim(address, ' ') <> '' AND start_date IS NOT NULL
)
SELECT s.address, s.start_date, count(c.case_id) AS prior_cases,
       last(c.case_id ORDER BY c.filed_at, c.case_id) AS case_id,
       min(s.start_date - c.filed_at::DATE)::INTEGER AS days_from_filing
FROM sites s
LEFT JOIN {{addressed_cases}} c
       ON c.address = s.address AND c.division_id = 3 AND c.filed_at::DATE <= s.start_date
GROUP BY s.address, s.start_date
