-- Every count with the demand level of its period.
SELECT station, service_date, total_boardings, period_start, coalesce(factor, 1)::DOUBLE AS factor
FROM ridership
ASOF LEFT JOIN (VALUES
    (DATE '2020-03-15', 0.20), (DATE '2020-06-01', 0.35), (DATE '2020-09-01', 0.40), (DATE '2021-01-01', 0.50),
    (DATE '2021-07-01', 0.60), (DATE '2022-01-01', 0.70), (DATE '2022-09-01', 0.78), (DATE '2023-06-01', 0.85),
    (DATE '2024-01-01', 0.90), (DATE '2025-01-01', 0.95)
) AS periods(period_start, factor) ON service_date >= period_start
