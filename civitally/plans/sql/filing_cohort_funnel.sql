SELECT year(filed_on) || ' Q' || quarter(filed_on) AS yearqtr, horizon_days, count(*) AS cases,
       count(*) FILTER (inspected_on BETWEEN filed_on AND filed_on + horizon_days) AS inspected,
       count(*) FILTER (heard_on BETWEEN filed_on AND filed_on + horizon_days) AS heard,
       count(*) FILTER (complied_on BETWEEN filed_on AND filed_on + horizon_days) AS complied
FROM {{case_milestones}}
JOIN (VALUES (30), (90), (180), (365)) h(horizon_days)
    ON filed_on + horizon_days <= DATE '2016-03-15'
WHERE filed_on >= DATE '2010-01-01'
GROUP BY ALL
