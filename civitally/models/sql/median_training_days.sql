-- The constant estimate that the permit model has to beat.
SELECT median(days) AS days
FROM {{issued_permits}}
WHERE route = 'staff' AND lower(rtrim(division, ' ')) = 'hdlc' AND issued_at < DATE '2015-01-01'
