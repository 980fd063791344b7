-- Undeleted code-enforcement cases, with their district if they have one.
SELECT c.*, d.council_district
FROM cases c
LEFT JOIN case_details d USING (case_id)
WHERE NOT c.is_deleted AND c.division_id = 3
