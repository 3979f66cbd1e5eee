-- The departures of carrier CO.
SELECT unique_carrier, dep_time, flight_num
FROM flights
WHERE unique_carrier = 'CO'
