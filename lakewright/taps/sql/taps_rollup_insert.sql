-- Tap totals per route where they fit 16 bits.
SELECT route_id, TRY_CAST(sum(total_taps) AS SMALLINT) AS tap_count
FROM raw_taps
GROUP BY route_id
