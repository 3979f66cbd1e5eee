-- Whether a location or an account key helps each affected table.
WITH affected_tables AS (
    SELECT *, 'abfss://' || container || '@' || account || '.blob.store.example/' AS blob_prefix
    FROM ${endpoint_diagnosis}
    WHERE affected
), checked AS (
    SELECT table_id, blob_prefix,
           EXISTS (
               FROM catalog_settings
               WHERE kind = 'location'
                 AND (starts_with(setting_value, blob_prefix) OR starts_with(blob_prefix, setting_value))
           ) AS location_covers,
           EXISTS (FROM catalog_settings WHERE kind = 'keyed_account' AND setting_name = account) AS key_configured
    FROM affected_tables
)
SELECT *, location_covers OR key_configured AS resolved
FROM checked
