-- The state of every federated catalog.
WITH connections AS (
    SELECT catalog_name,
           coalesce(trim(nullif(regexp_extract(setting_value, 'host\s*->\s*([^,]+)', 1), '')), 'unknown') AS host
    FROM catalog_settings
    WHERE kind = 'connection'
    QUALIFY row_number() OVER (PARTITION BY catalog_name ORDER BY setting_id) = 1
)
SELECT catalog_name, host, count(DISTINCT schema_name) AS schema_count, count(table_id) AS table_count,
       count(table_id) FILTER (describe_error IS NULL) AS metadata_readable,
       count(table_id) FILTER (read_error IS NULL) AS data_readable,
       count(resolved) AS affected,
       count(*) FILTER (NOT resolved) AS unresolved,
       count(read_error) FILTER (resolved IS NOT NULL) AS affected_read_failures,
       count(table_id) > 0 AND count(describe_error) + count(read_error) = 0 AS passed
FROM connections
LEFT JOIN (FROM catalog_tables WHERE schema_name <> 'information_schema') USING (catalog_name)
LEFT JOIN ${endpoint_workarounds} USING (table_id)
GROUP BY catalog_name, host
