WITH followed AS (
    SELECT council_district, filed_at::DATE AS filed_on,
           (SELECT min(event_at::DATE) FROM {{hearing_events}} h
            WHERE h.case_id = c.case_id AND complies
              AND event_at::DATE BETWEEN c.filed_at::DATE AND DATE '2016-03-15') AS complied_on
    FROM cases c
    JOIN case_details USING (case_id)
    WHERE NOT is_deleted AND division_id = 3
      AND filed_at::DATE BETWEEN DATE '2010-01-01' AND DATE '2016-03-15'
),
outcomes AS (
    SELECT *, (coalesce(complied_on, DATE '2016-03-15') - filed_on)::INTEGER AS days FROM followed
),
steps AS (
    SELECT DISTINCT council_district, days,
           count(complied_on) OVER (PARTITION BY council_district, days) AS complied,
           count(*) OVER (PARTITION BY council_district ORDER BY days DESC) AS at_risk
    FROM outcomes
)
SELECT *, product(1 - complied / at_risk) OVER (PARTITION BY council_district ORDER BY days)
           AS survival
FROM steps
WHERE complied > 0
