WITH heard AS {{hearings}},
grid AS (
    SELECT council_district,
           unnest(generate_series(DATE '2009-01-01', DATE '2016-01-01', INTERVAL 3 MONTH)) AS starts
    FROM (SELECT DISTINCT council_district FROM heard)
),
counted AS (
    SELECT g.council_district, g.starts, count(*) FILTER (h.is_initial) AS value
    FROM grid g
    LEFT JOIN heard h ON h.council_district IS NOT DISTINCT FROM g.council_district
                     AND date_trunc('quarter', h.event_at) = g.starts
    GROUP BY ALL
)
SELECT council_district, year(starts) || ' Q' || quarter(starts) AS yearqtr, value,
       value - lag(value) OVER w AS quarter_change,
       100 * (value - lag(value, 4) OVER w) / nullif(lag(value, 4) OVER w, 0)
           AS year_change_percent,
       (sum(value) OVER (PARTITION BY council_district, year(starts) ORDER BY starts))::BIGINT
           AS year_to_date
FROM counted
WINDOW w AS (PARTITION BY council_district ORDER BY starts)
QUALIFY year(starts) >= 2010
