-- Whether each table is the same in both runs.
SELECT table_name, old_rows, new_rows, coalesce(differing, 0) AS differing_rows, differing IS NULL AS passed
FROM (
    SELECT table_name, count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows
    FROM output_rows
    WHERE side IN ('old', 'new')
    GROUP BY table_name
)
LEFT JOIN (SELECT table_name, count(*) AS differing FROM ${ab_symmetric_diff} GROUP BY table_name) USING (table_name)
