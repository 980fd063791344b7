SELECT coalesce(nullif(lower(trim(last_hearing_status, ' ')), ''), 'unknown') AS from_judgment,
       coalesce(nullif(lower(trim(judgment, ' ')), ''), 'unknown') AS to_judgment,
       count(*) AS hearings,
       count(*) / sum(count(*)) OVER (PARTITION BY from_judgment) AS share,
       avg(hearing_date - last_hearing) AS mean_days
FROM {{hearing_history}}
WHERE last_hearing IS NOT NULL
GROUP BY from_judgment, to_judgment
