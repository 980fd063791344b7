WITH filed AS (
    SELECT case_id, address, filed_at::DATE AS filed_on
    FROM {{addressed_cases}}
    WHERE division_id = 3 AND address IS NOT NULL AND description NOT ILIKE '%###TEST###%'
),
complied AS (
    SELECT address, min(event_at)::DATE AS complied_on
    FROM filed
    JOIN {{hearing_events}} USING (case_id)
    WHERE complies AND NOT regexp_matches(lower(status), 'non|not |unabate')
    GROUP BY case_id, address, filed_on
    HAVING complied_on BETWEEN filed_on AND DATE '2016-03-15' - 365
)
SELECT year(complied_on) || ' Q' || quarter(complied_on) AS yearqtr, count(*) AS complied,
       count(*) FILTER (EXISTS (FROM filed f
                                WHERE f.address = c.address
                                  AND f.filed_on - c.complied_on BETWEEN 1 AND 365)) AS relapsed
FROM complied c
GROUP BY yearqtr
