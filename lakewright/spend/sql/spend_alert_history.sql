-- The alerts of a check at each midnight.
WITH candidates AS (
    SELECT *, used_at::DATE + unnest(range(9))::INT AS alert_date
    FROM (SELECT DISTINCT * FROM usage_records WHERE user_email IS NOT NULL)
), alerts AS (
    SELECT alert_date, user_email, workspace_id, sum(list_cost)::DECIMAL(28, 2) AS list_cost
    FROM candidates
    WHERE used_at > (alert_date - 7)::TIMESTAMP AND used_at <= alert_date::TIMESTAMP
    GROUP BY ALL
    HAVING sum(candidates.list_cost) > 1000
)
SELECT *, NOT EXISTS (
    FROM alerts AS earlier
    WHERE earlier.alert_date = alerts.alert_date - 1
      AND earlier.user_email = alerts.user_email AND earlier.workspace_id = alerts.workspace_id
) AS is_new
FROM alerts
