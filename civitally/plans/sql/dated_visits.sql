-- Completed inspections that have a time.
SELECT *
FROM inspections
WHERE is_complete AND NOT is_deleted AND inspected_at IS NOT NULL
