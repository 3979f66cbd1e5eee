-- The rows by which the two runs differ.
SELECT *, 'old' AS side FROM ${ab_missing_rows}
UNION ALL
SELECT *, 'new' FROM (
    SELECT * EXCLUDE side FROM output_rows WHERE side = 'new'
    EXCEPT ALL
    SELECT * EXCLUDE side FROM output_rows WHERE side = 'old'
)
