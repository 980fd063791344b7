WITH heard AS (FROM {{hearings}} WHERE description NOT ILIKE '%###TEST###%'),
first_heard AS (
    SELECT min(event_at) AS event_at, list(judgment) AS judgments
    FROM (FROM heard QUALIFY rank() OVER (PARTITION BY case_id ORDER BY event_at NULLS LAST) = 1)
    GROUP BY case_id
),
amounts ("index", day, amount) AS (
    SELECT CASE ledger WHEN 'lien_waivers' THEN '6-7' ELSE '6-2' END, ledger_month, amount
    FROM monthly_ledgers
    WHERE ledger IN ('demolition_inspections', 'lien_waivers') AND ledger_month IS NOT NULL
    UNION ALL
    SELECT '6-2', min(inspected_at), 1
    FROM {{inspection_pairs}}
    WHERE description NOT ILIKE '%###TEST###%'
    GROUP BY inspection_id
    UNION ALL
    SELECT '6-3', event_at, 1 FROM first_heard
    UNION ALL
    SELECT '6-4', event_at, list_contains(judgments, 'reset: insufficient notice')::INTEGER
    FROM first_heard
    UNION ALL
    SELECT '6-5', event_at, list_contains(judgments, 'reset: not re-inspected')::INTEGER
    FROM first_heard
    UNION ALL
    SELECT '6-7', min(event_at), 1
    FROM heard
    WHERE complies AND NOT regexp_matches(lower(status), 'non|not |unabate')
      AND event_at IS NOT NULL
    GROUP BY case_id
),
sides ("index", yearqtr, published, mended) AS (
    SELECT replace(measure, '_', '-'), yearqtr, value, NULL
    FROM {{code_enforcement_report}}
    WHERE measure NOT IN ('6_1', '6_6')
    UNION ALL
    SELECT "index", yearqtr, value, NULL FROM {{avg_days_to_approve}}
    UNION ALL
    SELECT "index", year(day) || ' Q' || quarter(day) AS yearqtr, NULL,
           CASE WHEN count(amount) = count(*) THEN sum(amount) END
    FROM amounts
    GROUP BY "index", yearqtr
    UNION ALL
    SELECT '19-1', year(issued_at) || ' Q' || quarter(issued_at) AS yearqtr, NULL,
           round_even(10 * sum(days) / count(*), 0) / 10
    FROM {{issued_permits}}
    WHERE route = 'staff' AND lower(rtrim(division, ' ')) = 'hdlc'
    GROUP BY yearqtr
)
SELECT "index", yearqtr, max(published) AS published, max(mended) AS mended,
       max(mended) - max(published) AS difference
FROM sides
GROUP BY ALL
