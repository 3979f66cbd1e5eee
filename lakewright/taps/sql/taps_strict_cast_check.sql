-- Per text column, the values that a strict conversion rejects.
WITH taps AS ${numeric_texts}, counts(column_name, target_type, filled, accepted) AS (
    SELECT 'zone_raw', 'int', count(zone_raw), count(TRY_CAST(zone_integer AS INT)) FROM taps
    UNION ALL
    SELECT 'card_serial', 'bigint', count(card_serial), count(TRY_CAST(card_integer AS BIGINT)) FROM taps
    UNION ALL
    SELECT 'maybe_num', 'smallint', count(maybe_num), count(TRY_CAST(maybe_integer AS SMALLINT)) FROM taps
    UNION ALL
    SELECT 'fare_text', 'decimal(10,2)', count(fare_text),
           count(*) FILTER (abs(round(TRY_CAST(fare_number AS DECIMAL(38, 18)), 2)) < 100000000)
    FROM taps
)
SELECT column_name, target_type, filled, filled - accepted AS rejected, filled = accepted AS passed
FROM counts
