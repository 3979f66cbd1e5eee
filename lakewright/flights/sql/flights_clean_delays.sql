-- Arrival delays, and those that are whole numbers in their plainest spelling.
SELECT unique_carrier, flight_num, arr_delay,
       CASE WHEN regexp_full_match(arr_delay, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(arr_delay AS HUGEINT)::VARCHAR END AS clean_arr_delay
FROM flights
