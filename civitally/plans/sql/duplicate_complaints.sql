WITH gaps AS (
    SELECT *, filed_at::DATE - lag(filed_at::DATE) OVER w AS gap
    FROM {{addressed_cases}}
    WHERE address IS NOT NULL AND division_id IS NOT NULL AND filed_at IS NOT NULL
    WINDOW w AS (PARTITION BY address, division_id ORDER BY filed_at, case_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 14)
                  OVER (PARTITION BY address, division_id ORDER BY filed_at, case_id) AS burst
    FROM gaps
)
SELECT case_id, address, first(case_id) OVER whole AS lead_case_id,
       count(*) OVER whole AS group_size,
       (filed_at::DATE - first(filed_at::DATE) OVER whole)::INTEGER AS days_after_lead
FROM numbered
WINDOW whole AS (PARTITION BY address, division_id, burst ORDER BY filed_at, case_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY group_size >= 2
