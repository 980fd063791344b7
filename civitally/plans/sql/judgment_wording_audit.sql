SELECT status AS judgment, count(*) AS hearings, count(DISTINCT case_id) AS cases,
       bool_and(complies) AS counts_as_compliance,
       CASE WHEN status IN ('Reset: Insufficient Notice', 'Reset: Not Re-Inspected') THEN 'exact'
            WHEN lower(trim(status, ' '))
                IN ('reset: insufficient notice', 'reset: not re-inspected')
            THEN 'missed'
            ELSE 'none' END AS reset_match,
       min(event_at)::DATE AS first_used, max(event_at)::DATE AS last_used
FROM {{hearings}}
GROUP BY status
