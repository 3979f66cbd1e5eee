-- Planned boardings for 2026. Factors and shares are in hundredths.
WITH days AS (
    SELECT station, sum(total_boardings) // count(*) AS base,
           unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS service_date
    FROM ridership
    WHERE service_year = 2019 AND day_type = 'weekday' AND total_boardings IS NOT NULL
    GROUP BY station
)
SELECT station, service_date,
       greatest(0, base * [100, 100, 100, 100, 100, 55, 40][isodow(service_date)]
                        * [90, 95, 100, 102, 103, 95, 85, 85, 105, 105, 102, 88][month(service_date)]
                        * 95 // 1000000)::BIGINT AS total_boardings,
       total_boardings * 55 // 100 AS adult_boardings,
       total_boardings * 15 // 100 AS concession_boardings,
       total_boardings * 25 // 100 AS monthly_pass_boardings,
       total_boardings * 5 // 100 AS daypass_boardings
FROM days
