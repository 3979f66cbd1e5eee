-- Why a federated table cannot be read straight from storage.
WITH judged AS (
    SELECT *, EXISTS (
        FROM catalog_settings AS s
        WHERE kind = 'authorized_path' AND s.catalog_name = t.catalog_name
          AND (storage_location = rtrim(setting_value, '/') OR starts_with(storage_location, rtrim(setting_value, '/') || '/'))
    ) AS authorized, rtrim(storage_location, '/') AS folder
    FROM catalog_tables AS t
    WHERE schema_name <> 'information_schema'
      AND catalog_name IN (SELECT catalog_name FROM catalog_settings WHERE kind = 'connection')
), explained AS (
    SELECT table_id, [reason FOR reason IN [
        if(lower(provider) = 'iceberg', NULL, 'not_iceberg'),
        if(regexp_matches(storage_location, '[ #\[\]]'), 'bad_characters', NULL),
        if(metadata_location = folder OR starts_with(metadata_location, folder || '/'), NULL, 'metadata_outside'),
        if(regexp_matches(storage_location, '^(s3[an]?|abfss?|gs|r2|wasbs?)://'), NULL, 'unsupported_scheme'),
        if(authorized, NULL, 'not_authorized'),
        if(contains(metadata_location, '.blob.store.example'), 'blob_endpoint', NULL)
    ] IF reason IS NOT NULL] AS reasons
    FROM judged
)
SELECT table_id, reasons, len(reasons) = 0 AS eligible
FROM explained
