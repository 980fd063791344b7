WITH RECURSIVE placed AS {{open_placed_cases}},
near AS (
    SELECT a.case_id, b.case_id AS other
    FROM placed a
    JOIN placed b ON b.x BETWEEN a.x - 201 AND a.x + 201
    WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 200 * 200
),
core AS (SELECT case_id FROM near GROUP BY case_id HAVING count(*) >= 6),
core_links AS (FROM near WHERE case_id IN (FROM core) AND other IN (FROM core)),
-- Only a core case with no lower one near it can name a cluster.
reached AS (
    SELECT case_id, case_id AS origin FROM core_links GROUP BY case_id HAVING min(other) = case_id
    UNION
    SELECT other, origin FROM reached JOIN core_links USING (case_id) WHERE other > origin
),
clusters AS (SELECT case_id AS other, min(origin) AS cluster_id FROM reached GROUP BY case_id)
SELECT case_id,
       CASE WHEN count(*) >= 6 THEN 'core' WHEN count(cluster_id) > 0 THEN 'edge' ELSE 'alone' END
           AS role,
       min(cluster_id) AS cluster_id
FROM near
LEFT JOIN clusters USING (other)
GROUP BY case_id
