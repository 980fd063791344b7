WITH history AS (
    SELECT is_after, event_id, case_id, event_at::DATE AS hearing_date, status AS judgment,
           previous_at::DATE AS last_hearing,
           CASE WHEN previous_at IS NULL THEN 'Initial Hearing' ELSE 'Reset Hearing' END
               AS case_history
    FROM {{hearings_before_and_after}}
),
earlier AS (SELECT * EXCLUDE (is_after) FROM history WHERE NOT is_after),
later AS (SELECT * EXCLUDE (is_after) FROM history WHERE is_after)
SELECT event_id,
       CASE WHEN event_id IN (SELECT event_id FROM earlier)
            THEN 'update' ELSE 'insert' END AS action,
       * EXCLUDE (event_id)
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT event_id, 'delete', * EXCLUDE (event_id)
FROM earlier
WHERE event_id NOT IN (SELECT event_id FROM later)
