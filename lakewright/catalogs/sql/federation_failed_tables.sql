-- The federated tables that could not be described or read.
SELECT table_id, catalog_name, schema_name, table_name,
       left(describe_error, 200) AS describe_error, left(read_error, 200) AS read_error
FROM catalog_tables
WHERE schema_name <> 'information_schema'
  AND coalesce(describe_error, read_error) IS NOT NULL
  AND catalog_name IN (SELECT catalog_name FROM catalog_settings WHERE kind = 'connection')
