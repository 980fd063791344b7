-- Initial hearings and their resets by quarter; one missing judgment blanks the resets.
SELECT yearqtr, count(*) AS initial_hearings,
       CASE WHEN bool_and(status IS NOT NULL)
            THEN count(*) FILTER (status = 'Reset: Insufficient Notice') END AS notice_resets,
       CASE WHEN bool_and(status IS NOT NULL)
            THEN count(*) FILTER (status = 'Reset: Not Re-Inspected') END AS reinspection_resets
FROM {{hearings}}
WHERE is_initial
GROUP BY yearqtr
