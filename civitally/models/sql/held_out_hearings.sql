-- The first hearings that are given a risk.
SELECT event_id, judgment LIKE 'reset%' AS was_reset
FROM {{hearings}}
WHERE is_initial AND status IS NOT NULL AND event_at >= DATE '2015-01-01'
