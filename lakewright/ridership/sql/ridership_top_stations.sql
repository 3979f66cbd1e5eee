-- The 20 stations with the highest mean daily boardings.
SELECT (row_number() OVER (ORDER BY avg(total_boardings) DESC, rail_line, station))::INT AS place,
       rail_line, station, avg(total_boardings) AS mean_boardings
FROM ridership
WHERE rail_line IS NOT NULL AND total_boardings IS NOT NULL
GROUP BY rail_line, station
QUALIFY place <= 20
