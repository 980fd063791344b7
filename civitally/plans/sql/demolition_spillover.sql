WITH placed AS (
    FROM {{addressed_cases}}
    WHERE division_id = 3 AND x > 0 AND y > 0 AND isfinite(x) AND isfinite(y)
),
pairs AS (
    SELECT s.address, s.start_date, s.case_id, c.filed_at::DATE > s.start_date AS is_after,
           (c.x - p.x) * (c.x - p.x) + (c.y - p.y) * (c.y - p.y) <= 250 * 250 AS is_near
    FROM {{demolition_case_match}} s
    JOIN placed p ON p.case_id = s.case_id
    LEFT JOIN placed c
           ON (c.x - p.x) * (c.x - p.x) + (c.y - p.y) * (c.y - p.y) <= 750 * 750
          AND abs(c.filed_at::DATE - s.start_date) BETWEEN 1 AND 365
          AND c.address IS DISTINCT FROM s.address
)
SELECT address, start_date, case_id,
       count(*) FILTER (is_near AND NOT is_after) AS near_before,
       count(*) FILTER (is_near AND is_after) AS near_after,
       count(*) FILTER (NOT is_near AND NOT is_after) AS ring_before,
       count(*) FILTER (NOT is_near AND is_after) AS ring_after,
       near_before * ring_after / nullif(ring_before, 0) AS expected_after,
       start_date + 365 <= DATE '2016-03-15' AS is_ripe
FROM pairs
GROUP BY address, start_date, case_id
