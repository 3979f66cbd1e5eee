-- Per file, the records that a load keeps and those that it drops. The arrival time is the seventh field.
WITH records AS (
    SELECT source_file,
           nullif(trim(regexp_extract_all(csv_line || ',', '("[^"]*"|[^,]*),', 1)[7], '"'), '') AS arr_time
    FROM flight_lines
    WHERE trim(csv_line) <> ''
)
SELECT source_file, count(*) AS records,
       count(*) FILTER (arr_time = 'ArrTime') AS failing_not_a_header,
       count(*) FILTER (arr_time IS NULL) AS failing_has_arrival_field,
       count(*) FILTER (arr_time <> 'ArrTime') AS admitted
FROM records
GROUP BY source_file
