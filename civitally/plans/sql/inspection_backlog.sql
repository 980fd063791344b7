WITH queue AS (
    SELECT council_district, filed_at::DATE AS joins_on,
           (SELECT min(greatest(inspected_at, c.filed_at))::DATE
            FROM {{dated_visits}} v WHERE v.case_id = c.case_id) AS leaves_on
    FROM {{enforcement_cases}} c
    WHERE filed_at IS NOT NULL
),
daily AS (
    SELECT *, unnest(generate_series(DATE '2010-01-01', DATE '2016-03-15', INTERVAL 1 DAY))::DATE
                  AS report_date
    FROM queue
)
SELECT council_district, report_date,
       count(*) FILTER (joins_on = report_date) AS arrived,
       count(*) FILTER (leaves_on = report_date) AS cleared,
       count(*) FILTER (joins_on <= report_date AND coalesce(leaves_on > report_date, true))
           AS waiting
FROM daily
GROUP BY ALL
