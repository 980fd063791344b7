WITH firsts AS (
    SELECT min(event_at) AS complied_at
    FROM {{hearings}}
    WHERE complies AND event_at IS NOT NULL
        AND NOT regexp_matches(lower(status), 'non|not |unabate')
    GROUP BY case_id
)
SELECT year(complied_at) || ' Q' || quarter(complied_at) AS yearqtr, count(*) AS cases,
       (sum(count(*)) OVER (ORDER BY min(complied_at)))::BIGINT AS cases_to_date
FROM firsts
GROUP BY yearqtr
