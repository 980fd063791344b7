-- Undeleted cases with their tidied address, null if they have none.
SELECT *, nullif(lower(regexp_replace(trim(location, ' '), ' +', ' ', 'g')), '') AS address
FROM cases
WHERE NOT is_deleted
