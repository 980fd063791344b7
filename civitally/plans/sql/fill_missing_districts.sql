WITH live AS (
    SELECT case_id, council_district, x, y,
           isfinite(x) AND isfinite(y) AND x > 0 AND y > 0 AS is_placed
    FROM cases
    LEFT JOIN case_details USING (case_id)
    WHERE NOT is_deleted
),
lacking AS (FROM live WHERE council_district IS NULL),
closest AS (
    SELECT a.case_id, b.case_id AS donor_case_id, b.council_district,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS feet
    FROM lacking a
    JOIN live b ON b.x BETWEEN a.x - 501 AND a.x + 501
    WHERE a.is_placed AND b.is_placed AND b.council_district IS NOT NULL AND feet <= 500
    QUALIFY row_number() OVER (PARTITION BY a.case_id ORDER BY feet, b.case_id) = 1
)
SELECT case_id, donor_case_id, closest.council_district, feet
FROM lacking
LEFT JOIN closest USING (case_id)
