-- Cases that were not inspected within 30 days of their filing.
WITH due AS (
    SELECT case_id, filed_at::DATE + 30 AS due_on,
           (SELECT min(inspected_at)::DATE FROM {{dated_visits}} v
            WHERE v.case_id = c.case_id AND inspected_at::DATE <= DATE '2016-03-15') AS inspected_on
    FROM {{enforcement_cases}} c
    WHERE filed_at >= TIMESTAMP '2010-01-01'
)
SELECT *, (coalesce(inspected_on, DATE '2016-03-15') - due_on)::INTEGER AS days_overdue
FROM due
WHERE due_on < DATE '2016-03-15' AND (inspected_on IS NULL OR inspected_on > due_on)
