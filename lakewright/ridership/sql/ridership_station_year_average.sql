-- Mean daily boardings per station, line and year, rounded half up.
SELECT station, rail_line, service_year, round(avg(total_boardings)) AS avg_daily_boardings, count(*) AS day_count
FROM ridership
WHERE service_year >= 2023
GROUP BY ALL
