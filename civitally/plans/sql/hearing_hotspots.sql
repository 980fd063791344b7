WITH cells AS (
    SELECT floor(x / 500)::BIGINT AS cell_x, floor(y / 500)::BIGINT AS cell_y,
           count(*) AS hearings, count(DISTINCT case_id) AS cases
    FROM {{hearings}}
    WHERE isfinite(x) AND isfinite(y) AND x > 0 AND y > 0
    GROUP BY ALL
),
blocks AS (
    SELECT c.*, sum(n.hearings)::BIGINT AS block_hearings
    FROM cells c
    JOIN cells n ON n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
                AND n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
    GROUP BY ALL
)
SELECT *, 2 * block_hearings * count(*) OVER () >= 3 * sum(block_hearings) OVER () AS is_hotspot
FROM blocks
