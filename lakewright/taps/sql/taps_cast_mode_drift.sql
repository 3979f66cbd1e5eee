-- The raw values that only a lenient cast converts.
WITH taps AS ${numeric_texts}, lost(column_name, raw_value, legacy_value) AS (
    SELECT 'card_serial', card_serial, TRY_CAST(trunc(TRY_CAST(card_fixed_point AS DECIMAL(38, 15))) AS BIGINT)
    FROM taps WHERE card_integer IS NULL
    UNION ALL
    SELECT 'zone_raw', zone_raw, TRY_CAST(trunc(TRY_CAST(zone_fixed_point AS DECIMAL(38, 15))) AS INT)
    FROM taps WHERE zone_integer IS NULL
    UNION ALL
    SELECT 'maybe_num', maybe_num, TRY_CAST(trunc(TRY_CAST(maybe_fixed_point AS DECIMAL(38, 15))) AS SMALLINT)
    FROM taps WHERE maybe_integer IS NULL
    UNION ALL
    SELECT 'total_taps', total_taps::VARCHAR, (total_taps % 65536 + 98304) % 65536 - 32768
    FROM taps WHERE total_taps NOT BETWEEN -32768 AND 32767
)
SELECT column_name, raw_value, legacy_value, count(*) AS row_count
FROM lost
WHERE legacy_value IS NOT NULL
GROUP BY ALL
