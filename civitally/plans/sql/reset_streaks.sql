WITH numbered AS (
    SELECT *, row_number() OVER w AS place, lead(status) OVER w AS next_status
    FROM {{hearings}}
    WHERE event_at IS NOT NULL
    WINDOW w AS (PARTITION BY case_id ORDER BY event_at, event_id)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY case_id ORDER BY place) AS run
    FROM numbered
    WHERE judgment LIKE 'reset%'
)
SELECT first(event_id ORDER BY place) AS first_event_id, case_id, count(*) AS resets,
       min(event_at)::DATE AS started_on, max(event_at)::DATE AS ended_on,
       last(next_status ORDER BY place) AS next_judgment
FROM runs
GROUP BY case_id, run
HAVING count(*) >= 2
