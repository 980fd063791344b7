WITH routes AS (
    SELECT upper(rtrim(division, ' ')) AS division,
           year(issued_at) || ' Q' || quarter(issued_at) AS yearqtr,
           route, count(*) AS permits, avg(days) AS mean_days
    FROM {{issued_permits}}
    GROUP BY 1, 2, 3
)
SELECT *, permits / sum(permits) OVER (PARTITION BY division, yearqtr) AS share
FROM routes
