WITH heard AS {{hearings_before_and_after}},
counted AS (
    SELECT 'initial' AS measure, * FROM heard WHERE previous_at IS NULL
    UNION ALL
    SELECT 'compliance', * FROM heard WHERE status ILIKE '%compli%' OR status ILIKE '%abate%'
)
SELECT measure, year(event_at) || ' Q' || quarter(event_at) AS yearqtr,
       nullif(count(*) FILTER (NOT is_after), 0) AS old_value,
       nullif(count(*) FILTER (is_after), 0) AS new_value,
       CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete'
            WHEN old_value = new_value THEN 'same' ELSE 'update' END AS action
FROM counted
GROUP BY measure, yearqtr
