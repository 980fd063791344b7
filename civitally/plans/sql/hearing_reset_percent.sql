SELECT yearqtr, is_initial, count(*) AS hearings, count(status) AS judged,
       100 * count(*) FILTER (judgment = 'reset: insufficient notice') / nullif(count(status), 0)
           AS notice_percent,
       100 * count(*) FILTER (judgment = 'reset: not re-inspected') / nullif(count(status), 0)
           AS reinspection_percent
FROM {{hearings}}
GROUP BY ALL
