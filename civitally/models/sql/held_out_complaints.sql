-- The cases for which a division is suggested.
SELECT case_id, division_id
FROM cases
WHERE NOT is_deleted AND description NOT ILIKE '%###TEST###%' AND filed_at IS NOT NULL
  AND (filed_at >= DATE '2015-01-01' OR division_id IS NULL)
