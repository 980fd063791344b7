WITH notices AS (
    FROM case_events
    JOIN event_types USING (event_type_id)
    WHERE category = 2 AND is_complete AND NOT is_deleted AND event_at IS NOT NULL
    QUALIFY event_id = max(event_id) OVER (PARTITION BY case_id, event_at)
),
noticed AS (
    SELECT h.judgment, n.status, h.event_at::DATE - n.event_at::DATE AS lead_days
    FROM {{hearings}} h
    ASOF LEFT JOIN notices n ON n.case_id = h.case_id AND n.event_at < h.event_at
    WHERE h.event_at IS NOT NULL AND h.status IS NOT NULL
)
SELECT CASE WHEN lead_days IS NULL THEN 'no notice'
            ELSE coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') END AS served,
       CASE WHEN lead_days >= 28 THEN '28 or more' WHEN lead_days >= 14 THEN '14-27'
            WHEN lead_days >= 7 THEN '7-13' WHEN lead_days >= 0 THEN '0-6' END AS lead_band,
       count(*) AS hearings,
       count(*) FILTER (judgment = 'reset: insufficient notice') AS notice_resets,
       100 * notice_resets / hearings AS reset_percent
FROM noticed
GROUP BY served, lead_band
