-- Mean daily boardings per line.
SELECT rail_line, avg(total_boardings) AS mean_boardings
FROM ridership
WHERE rail_line IS NOT NULL
GROUP BY rail_line
