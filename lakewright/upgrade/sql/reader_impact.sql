-- The readers of a written table that run below the writer's target.
WITH writes AS (
    SELECT workload_id AS writer_id, lower(unnest(tables_written)) AS table_name,
           nullif(regexp_extract(target_runtime, '^\s*(\d+\.\d+)', 1), '') AS target_version
    FROM workloads
), reads AS (
    SELECT workload_id AS reader_id, lower(unnest(tables_read)) AS table_name,
           nullif(regexp_extract(source_runtime, '^\s*(\d+\.\d+)', 1), '') AS reader_version
    FROM workloads
)
SELECT DISTINCT writer_id, table_name, reader_id, reader_version, target_version
FROM writes JOIN reads USING (table_name)
WHERE reader_id <> writer_id AND string_split(reader_version, '.')::BIGINT[] < string_split(target_version, '.')::BIGINT[]
