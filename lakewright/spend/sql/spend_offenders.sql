-- The users whose spend in a workspace passed $1,000.
SELECT user_email, workspace_id,
       sum(list_cost)::DECIMAL(28, 2) AS list_cost, sum(units)::DECIMAL(28, 2) AS units,
       count(DISTINCT notebook_path) AS notebooks_used,
       list_sort(list_distinct(list(notebook_path))) AS notebook_paths
FROM ${usage_in_window} AS billed
GROUP BY user_email, workspace_id
HAVING sum(billed.list_cost) > 1000
