-- Open code-enforcement cases that can be found on the map.
SELECT case_id, x, y
FROM cases
WHERE NOT is_deleted AND NOT is_closed AND division_id = 3
  AND isfinite(x) AND isfinite(y) AND x > 0 AND y > 0
