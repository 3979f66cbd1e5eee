-- A gapless calendar per station.
WITH days AS (
    SELECT station, unnest(generate_series(min(service_date), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS service_date
    FROM ridership
    GROUP BY station
)
SELECT station, service_date, year(service_date)::INT AS service_year, month(service_date)::INT AS service_month,
       (isodow(service_date) - 1)::INT AS day_of_week, if(isodow(service_date) > 5, 'weekend', 'weekday') AS day_type,
       EXISTS (FROM ridership r WHERE r.station = days.station AND r.service_date = days.service_date) AS reported
FROM days
