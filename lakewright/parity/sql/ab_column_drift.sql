-- Per table and column, the values that only one run has, counting repeats.
WITH changes AS (
    SELECT table_name,
           CASE 0 WHEN grouping(rider_id) THEN 'rider_id' WHEN grouping(route_id) THEN 'route_id'
                  WHEN grouping(tap_ts) THEN 'tap_ts' ELSE 'fare_amount' END AS column_name,
           rider_id IS NULL AND route_id IS NULL AND tap_ts IS NULL AND fare_amount IS NULL AS is_null,
           count(*) FILTER (side = 'new') - count(*) FILTER (side = 'old') AS change
    FROM output_rows
    WHERE side IN ('old', 'new')
    GROUP BY table_name, GROUPING SETS (rider_id, route_id, tap_ts, fare_amount)
)
SELECT table_name, column_name,
       coalesce(-sum(change) FILTER (change < 0), 0)::BIGINT AS values_lost,
       coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS values_gained,
       coalesce(sum(change) FILTER (is_null), 0)::BIGINT AS nulls_added
FROM changes
GROUP BY table_name, column_name
