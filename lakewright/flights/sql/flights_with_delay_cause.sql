-- The flights that report at least one delay cause.
SELECT weather_delay, nas_delay, security_delay, late_aircraft_delay, is_arr_delayed
FROM flights
WHERE weather_delay <> 'NA' OR nas_delay <> 'NA' OR security_delay <> 'NA' OR late_aircraft_delay <> 'NA'
