-- What the published table holds.
SELECT count(*) AS records, count(DISTINCT station) AS stations, count(DISTINCT rail_line) AS rail_lines,
       count(DISTINCT municipality) AS municipalities,
       min(service_date) AS first_date, max(service_date) AS last_date
FROM ridership
