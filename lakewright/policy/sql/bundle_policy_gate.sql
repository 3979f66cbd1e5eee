-- Whether the policy lets each bundle deploy.
WITH bundles AS (
    SELECT workload_id, if(json_valid(bundle_json) AND regexp_matches(bundle_json, '^[[:space:]]*[{]'), bundle_json, NULL) AS bundle
    FROM workloads
    WHERE bundle_json IS NOT NULL
), listed AS (
    SELECT workload_id, CASE WHEN bundle IS NOT NULL
           THEN coalesce(map_entries((bundle -> '$.resources.jobs')::MAP(VARCHAR, JSON)), []) END AS entries
    FROM bundles
), counted AS (
    SELECT workload_id, len(entries) AS jobs,
           len([job FOR job IN entries IF NOT starts_with(coalesce(job.value ->> 'name', job.key), 'flights_')]) AS denials,
           len([job FOR job IN entries IF NOT json_exists(job.value, 'tags')]) AS warnings
    FROM listed
)
SELECT *, CASE WHEN jobs IS NULL THEN 'invalid' WHEN denials > 0 THEN 'blocked' ELSE 'allowed' END AS verdict
FROM counted
