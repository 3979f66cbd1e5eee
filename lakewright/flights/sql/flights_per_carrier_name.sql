-- Flights per name of a listed carrier.
SELECT description, count(*) AS flights
FROM flights JOIN carriers ON code = unique_carrier
GROUP BY description
