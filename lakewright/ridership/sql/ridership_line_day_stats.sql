-- Count, mean and exact median per line and day type, rounded half to even.
SELECT rail_line, day_type, count(total_boardings) AS observations,
       round_even(avg(total_boardings), 0) AS mean_boardings,
       round_even(median(total_boardings), 0) AS median_boardings
FROM ridership
WHERE service_year >= 2024 AND rail_line IS NOT NULL
GROUP BY rail_line, day_type
