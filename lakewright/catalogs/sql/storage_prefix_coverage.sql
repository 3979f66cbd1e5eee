-- The locations that cover each container with table metadata, on both endpoints.
WITH prefixes AS (
    SELECT DISTINCT regexp_extract(metadata_location, '^abfss://[^/]+/') AS prefix,
           nullif(replace(prefix, '.dfs.store.example', '.blob.store.example'), prefix) AS blob_prefix
    FROM catalog_tables
    WHERE describe_error IS NULL AND schema_name <> 'information_schema' AND prefix <> ''
), covered AS (
    SELECT url, list_sort(list_distinct(list(setting_name))) AS location_names
    FROM (SELECT prefix AS url FROM prefixes UNION SELECT blob_prefix FROM prefixes)
    JOIN catalog_settings ON kind = 'location' AND (starts_with(url, setting_value) OR starts_with(setting_value, url))
    GROUP BY url
)
SELECT prefix, coalesce(own.location_names, []) AS location_names, if(own.url IS NULL, 'FAIL', 'PASS') AS status,
       blob_prefix, if(blob_prefix IS NULL, NULL, coalesce(twin.location_names, [])) AS blob_location_names,
       if(blob_prefix IS NULL, NULL, if(twin.url IS NULL, 'WARN', 'PASS')) AS blob_status
FROM prefixes
LEFT JOIN covered AS own ON own.url = prefix
LEFT JOIN covered AS twin ON twin.url = blob_prefix
