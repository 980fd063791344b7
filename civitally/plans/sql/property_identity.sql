WITH RECURSIVE live AS {{addressed_cases}},
links AS (
    SELECT case_id AS one, min(case_id) OVER (PARTITION BY address) AS other
    FROM live WHERE address IS NOT NULL
    UNION
    SELECT case_id, min(case_id) OVER (PARTITION BY x, y)
    FROM live WHERE isfinite(x) AND isfinite(y) AND x > 0 AND y > 0
),
both_ways AS (FROM links UNION SELECT other, one FROM links),
reached AS (
    SELECT case_id, case_id AS origin FROM live
    UNION
    SELECT other, origin FROM reached JOIN both_ways ON one = case_id WHERE other > origin
)
SELECT case_id, min(origin) AS property_id,
       count(*) OVER (PARTITION BY min(origin)) AS property_cases
FROM reached
GROUP BY case_id
