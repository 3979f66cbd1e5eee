-- Boardings per year.
SELECT service_year, coalesce(sum(total_boardings), 0)::BIGINT AS boardings
FROM ridership
GROUP BY service_year
