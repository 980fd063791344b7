WITH sittings AS (
    SELECT date_trunc('hour', event_at) AS starts, count(*) AS heard
    FROM {{hearings}}
    WHERE event_at IS NOT NULL
    GROUP BY starts
)
SELECT year(starts)::INTEGER AS hearing_year, isodow(starts)::INTEGER AS weekday,
       hour(starts)::INTEGER AS start_hour, count(*) AS sittings, sum(heard)::BIGINT AS hearings,
       max(heard) AS peak_hearings, first(starts::DATE ORDER BY heard DESC, starts) AS peak_date
FROM sittings
GROUP BY ALL
