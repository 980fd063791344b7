-- The staff permits that are given an estimate.
SELECT permit_id, days AS actual_days
FROM {{issued_permits}}
WHERE route = 'staff' AND lower(rtrim(division, ' ')) = 'hdlc' AND issued_at >= DATE '2015-01-01'
