WITH guilty AS (
    SELECT yearqtr,
           (SELECT min(p.event_at::DATE - h.event_at::DATE)
            FROM case_events p
            JOIN event_types USING (event_type_id)
            WHERE category = 4 AND p.is_complete AND NOT p.is_deleted
              AND p.case_id = h.case_id AND p.event_at > h.event_at) AS days
    FROM {{hearings}} h
    WHERE judgment LIKE 'guilty%' AND description NOT ILIKE '%###TEST###%'
      AND event_at::DATE BETWEEN DATE '2010-01-01' AND DATE '2016-03-15' - 90
)
SELECT yearqtr, count(*) AS guilty_judgments, count(*) FILTER (days <= 90) AS enforced,
       avg(days) FILTER (days <= 90) AS mean_days
FROM guilty
GROUP BY yearqtr
