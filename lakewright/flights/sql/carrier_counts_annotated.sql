-- Flights per carrier code, with each description of the code.
SELECT unique_carrier, flights, description
FROM (SELECT unique_carrier, count(*) AS flights FROM flights GROUP BY unique_carrier)
LEFT JOIN carriers ON code = unique_carrier
