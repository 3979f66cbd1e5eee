-- The spend of those over $1,000 by notebook.
WITH notebook_spend AS (
    SELECT user_email, workspace_id, notebook_path,
           sum(list_cost)::DECIMAL(28, 2) AS list_cost, sum(units)::DECIMAL(28, 2) AS units
    FROM ${usage_in_window}
    GROUP BY ALL
)
SELECT *, list_cost::DOUBLE / nullif(sum(list_cost) OVER spender, 0)::DOUBLE AS cost_share
FROM notebook_spend
WINDOW spender AS (PARTITION BY user_email, workspace_id)
QUALIFY sum(list_cost) OVER spender > 1000
