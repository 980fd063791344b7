-- Demolitions by program and month, with rows that were published again counted once.
SELECT program, date_trunc('month', start_date)::DATE AS month_start, count(*) AS demolitions,
       coalesce(sum(unit_count), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM {{parsed_demolitions}})
GROUP BY program, month_start
