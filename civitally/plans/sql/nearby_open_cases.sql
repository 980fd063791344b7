WITH placed AS {{open_placed_cases}},
near AS (
    SELECT a.case_id, b.case_id AS other,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS feet
    FROM placed a
    JOIN placed b ON b.x BETWEEN a.x - 251 AND a.x + 251
    WHERE b.case_id <> a.case_id AND feet <= 250
)
SELECT case_id, count(other) AS neighbours, first(other ORDER BY feet, other) AS nearest_case_id,
       min(feet) AS nearest_feet
FROM placed
LEFT JOIN near USING (case_id)
GROUP BY case_id
