-- Published demolitions with the date and the number that can be read from them.
SELECT *,
       CASE WHEN regexp_full_match(left(demolition_start, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND demolition_start NOT LIKE '0000%'
            THEN try_cast(left(demolition_start, 10) AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(trim(units, ' '), '-?[0-9]{1,9}')
            THEN try_cast(trim(units, ' ') AS INTEGER) END AS unit_count
FROM demolitions
