-- The storage endpoints that each table's metadata points to.
WITH parsed AS (
    SELECT *,
           regexp_extract(metadata_location, 'abfss://([^@]+)@([^.]+)\.(blob|dfs)\.store\.example',
                          ['container', 'account', 'endpoint']) AS uri,
           regexp_matches(metadata_text, '@[^.]+\.blob\.store\.example') AS names_blob,
           regexp_matches(metadata_text, '@[^.]+\.dfs\.store\.example') AS names_dfs
    FROM catalog_tables
    WHERE describe_error IS NULL AND schema_name <> 'information_schema' AND starts_with(metadata_location, 'abfss://')
)
SELECT table_id,
       coalesce(nullif(uri.container, ''), 'unknown') AS container,
       coalesce(nullif(uri.account, ''), 'unknown') AS account,
       coalesce(nullif(uri.endpoint, ''), 'unknown') AS metadata_endpoint,
       CASE WHEN metadata_text IS NULL THEN 'unreadable' WHEN names_blob AND names_dfs THEN 'mixed'
            WHEN names_blob THEN 'blob' WHEN names_dfs THEN 'dfs' ELSE 'relative' END AS data_endpoint,
       contains(metadata_location, '.blob.store.example') OR data_endpoint IN ('blob', 'mixed') AS affected
FROM parsed
