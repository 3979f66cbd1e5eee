-- Each legacy table's successors by storage path.
WITH named AS (
    SELECT *, catalog_name || '.' || schema_name || '.' || table_name AS full_name FROM catalog_tables
)
SELECT legacy.table_id, legacy.full_name AS old_name,
       list_sort(list_distinct(list(successor.full_name))) AS new_names,
       count(DISTINCT successor.full_name) AS match_count,
       CASE match_count WHEN 0 THEN 'missing' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM named AS legacy
LEFT JOIN named AS successor
       ON successor.storage_location = legacy.storage_location AND successor.catalog_name <> 'hive_metastore'
WHERE legacy.catalog_name = 'hive_metastore' AND legacy.storage_location IS NOT NULL
GROUP BY legacy.table_id, legacy.full_name
