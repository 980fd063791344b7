WITH applications AS (
    SELECT upper(rtrim(division, ' ')) AS division, filed_at,
           if(was_issued, issued_at IS NULL, coalesce(is_closed, false)) AS is_undated,
           CASE WHEN NOT is_undated THEN if(was_issued, issued_at, expires_at) END AS ended_at
    FROM permits
    LEFT JOIN permit_details USING (permit_id)
    LEFT JOIN (SELECT DISTINCT permit_id, true AS was_issued FROM {{permit_issues}})
        USING (permit_id)
    WHERE NOT is_deleted AND description NOT ILIKE '%###TEST###%'
      AND filed_at::DATE <= DATE '2016-03-15'
),
monthly AS (
    SELECT division, is_undated, date_trunc('month', filed_at) AS filed_in,
           CASE WHEN ended_at::DATE <= DATE '2016-03-15'
                THEN date_trunc('month', greatest(ended_at, filed_at)) END AS ended_in,
           unnest(generate_series(DATE '2010-01-01', DATE '2016-03-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM applications
)
SELECT division, month_start,
       count(*) FILTER (filed_in = month_start) AS filed,
       count(*) FILTER (ended_in = month_start) AS ended,
       count(*) FILTER (filed_in <= month_start AND is_undated) AS end_unknown,
       count(*) FILTER (filed_in <= month_start AND NOT is_undated
                        AND coalesce(ended_in > month_start, true)) AS pending
FROM monthly
GROUP BY ALL
