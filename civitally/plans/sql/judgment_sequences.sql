-- Each case's judgments in order, from which the expected further hearings follow.
SELECT council_district, list(judgment ORDER BY event_at, event_id) AS judgments
FROM {{hearings}}
WHERE event_at IS NOT NULL
GROUP BY council_district, case_id
