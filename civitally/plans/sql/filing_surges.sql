WITH filings AS (
    SELECT case_id, council_district, date_trunc('week', filed_at)::DATE AS week_start
    FROM cases
    LEFT JOIN case_details USING (case_id)
    WHERE NOT is_deleted AND filed_at IS NOT NULL
),
grid AS (
    SELECT council_district,
           unnest(generate_series(DATE '2009-10-05', DATE '2016-03-07', INTERVAL 7 DAY))::DATE
               AS week_start
    FROM (SELECT DISTINCT council_district FROM filings)
),
counted AS (
    SELECT g.council_district, g.week_start, count(f.case_id) AS filed
    FROM grid g
    LEFT JOIN filings f ON f.council_district IS NOT DISTINCT FROM g.council_district
                       AND f.week_start = g.week_start
    GROUP BY ALL
)
SELECT *, (median(filed) OVER w)::BIGINT AS usual, filed >= 5 AND filed > 2 * usual AS is_surge
FROM counted
WINDOW w AS (PARTITION BY council_district ORDER BY week_start
             ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
QUALIFY week_start >= DATE '2010-01-04'
