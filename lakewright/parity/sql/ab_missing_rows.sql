-- The rows of the old run that the new run lacks.
SELECT * EXCLUDE side FROM output_rows WHERE side = 'old'
EXCEPT ALL
SELECT * EXCLUDE side FROM output_rows WHERE side = 'new'
