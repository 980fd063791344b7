SELECT h.event_id, h.status AS judgment,
       max(struct_pack(v.inspected_at, v.inspection_id)).inspection_id AS inspection_id,
       min(h.event_at::DATE - v.inspected_at::DATE)::INTEGER AS days_since,
       count(*) FILTER (h.event_at::DATE - v.inspected_at::DATE <= 30) AS recent_inspections
FROM {{hearings}} h
LEFT JOIN {{dated_visits}} v ON v.case_id = h.case_id AND v.inspected_at < h.event_at
GROUP BY h.event_id, h.status
