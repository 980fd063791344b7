WITH times (table_name, column_name, moment) AS (
    SELECT 'cases', 'filed_at', filed_at FROM cases
    UNION ALL SELECT 'cases', 'created_at', created_at FROM cases
    UNION ALL
    SELECT 'case_details', 'initial_inspection_at', initial_inspection_at FROM case_details
    UNION ALL SELECT 'case_details', 'first_inspection_at', first_inspection_at FROM case_details
    UNION ALL SELECT 'case_events', 'event_at', event_at FROM case_events
    UNION ALL SELECT 'inspections', 'inspected_at', inspected_at FROM inspections
    UNION ALL SELECT 'permits', 'filed_at', filed_at FROM permits
    UNION ALL SELECT 'permits', 'expires_at', expires_at FROM permits
    UNION ALL SELECT 'permit_details', 'filing_date', filing_date FROM permit_details
    UNION ALL SELECT 'permit_details', 'issued_at', issued_at FROM permit_details
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(moment) AS missing,
       count(*) FILTER (year(moment) NOT BETWEEN 1996 AND 2036) AS implausible,
       count(*) FILTER (moment >= DATE '2016-03-16' AND year(moment) <= 2036) AS after_run_date,
       count(*) FILTER (moment::TIME = TIME '00:00:00') AS at_midnight
FROM times
GROUP BY ALL
