-- Whether each mapping entry points to the same data as its legacy table.
WITH listed_entries AS (
    SELECT workload_id, unnest(name_mapping) AS entry, generate_subscripts(name_mapping, 1) AS place FROM workloads
), entries AS (
    SELECT workload_id, lower(trim(entry.old_name)) AS old_name, arg_max(trim(entry.new_name), place) AS new_name
    FROM listed_entries
    WHERE regexp_full_match(old_name, 'hive_metastore(\.[\pL\pN_]+){2}') AND trim(entry.new_name) <> ''
    GROUP BY ALL
), locations AS (
    SELECT lower(catalog_name || '.' || schema_name || '.' || table_name) AS name, list(storage_location) AS paths
    FROM catalog_tables
    GROUP BY name
)
SELECT workload_id, old_name, new_name,
       CASE WHEN legacy.name IS NULL THEN 'old_missing' WHEN successor.name IS NULL THEN 'new_missing'
            WHEN list_has_any(legacy.paths, successor.paths) THEN 'confirmed' ELSE 'unconfirmed' END AS status
FROM entries
LEFT JOIN locations AS legacy ON legacy.name = old_name
LEFT JOIN locations AS successor ON successor.name = lower(new_name)
