-- Rows, nulls and null fraction of every column.
SELECT column_name, row_count, row_count - filled_count AS null_count, filled_count,
       (row_count - filled_count) / nullif(row_count, 0) AS null_rate
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM flights)
    ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_count
)
