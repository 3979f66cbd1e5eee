-- The 1,000 most recent flights with their delay type.
WITH latest AS (
    FROM flights
    WHERE arr_time IS DISTINCT FROM 'ArrTime'
    ORDER BY flight_year DESC NULLS LAST, flight_month DESC NULLS LAST, day_of_month DESC NULLS LAST,
             crs_dep_time DESC NULLS LAST, COLUMNS(*) NULLS FIRST
    LIMIT 1000
)
SELECT *,
       CASE WHEN weather_delay <> 'NA' THEN 'WeatherDelay'
            WHEN nas_delay <> 'NA' THEN 'NASDelay'
            WHEN security_delay <> 'NA' THEN 'SecurityDelay'
            WHEN late_aircraft_delay <> 'NA' THEN 'LateAircraftDelay'
            WHEN 'YES' IN (is_arr_delayed, is_dep_delayed) THEN 'UncategorizedDelay' END AS delay_type
FROM latest
