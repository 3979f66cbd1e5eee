-- Distinct values of the identifying columns.
SELECT column_name, distinct_count, row_count
FROM (
    UNPIVOT (
        SELECT count(*) AS row_count,
               count(DISTINCT COLUMNS(['dep_time', 'unique_carrier', 'flight_num', 'tail_num', 'origin', 'dest']))
        FROM flights
    )
    ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE distinct_count
)
