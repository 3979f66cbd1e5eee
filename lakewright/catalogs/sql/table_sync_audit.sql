-- Sync and metadata status of each Iceberg table.
SELECT table_id, catalog_name, schema_name, table_name,
       CASE WHEN catalog_sync_name IS NULL OR catalog_sync_name = '' THEN 'FAIL_NO_SYNC'
            WHEN regexp_matches(auto_refresh_status, 'invalid|error') THEN 'FAIL_SYNC_ERROR'
            ELSE 'PASS' END AS sync_status,
       if(contains(metadata_info, '"status":"success"'), 'PASS', 'FAIL') AS metadata_status
FROM catalog_tables
WHERE lower(provider) = 'iceberg' AND schema_name <> 'INFORMATION_SCHEMA'
