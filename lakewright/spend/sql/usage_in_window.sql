-- Each record with a user in the seven days up to 2026-03-01, once.
SELECT DISTINCT * REPLACE (coalesce(list_cost, 0) AS list_cost, coalesce(units, 0) AS units)
FROM usage_records
WHERE user_email IS NOT NULL AND used_at > TIMESTAMP '2026-02-22' AND used_at <= TIMESTAMP '2026-03-01'
