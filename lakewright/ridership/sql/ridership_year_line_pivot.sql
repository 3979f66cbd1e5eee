-- Mean daily boardings by year and line.
SELECT service_year,
       avg(total_boardings) FILTER (rail_line = 'Amber') AS amber,
       avg(total_boardings) FILTER (rail_line = 'Cobalt') AS cobalt,
       avg(total_boardings) FILTER (rail_line = 'Juniper') AS juniper,
       avg(total_boardings) FILTER (rail_line = 'Saffron') AS saffron
FROM ridership
WHERE rail_line IS NOT NULL
GROUP BY service_year
