WITH steps AS (
    SELECT case_id, lower(trim(event_name, ' ')) AS step, min(event_at) AS first_at,
           max(event_at) AS last_at
    FROM case_events
    WHERE is_complete AND NOT is_deleted AND event_at IS NOT NULL AND trim(event_name, ' ') <> ''
      AND case_id IN (SELECT case_id FROM {{enforcement_cases}})
    GROUP BY ALL
),
paths AS (
    SELECT string_agg(step, ' > ' ORDER BY first_at, step) AS variant,
           (max(last_at)::DATE - min(first_at)::DATE)::INTEGER AS days
    FROM steps
    GROUP BY case_id
)
SELECT variant, count(*) AS cases, count(*) / sum(count(*)) OVER () AS share,
       list_sort(list(days))[(count(*) + 1) // 2] AS median_days
FROM paths
GROUP BY variant
