-- The taps with each numeric text trimmed, or null if it is not spelt as its column's name says.
WITH spellings AS (
    SELECT *,
           '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$' AS an_integer,
           '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))[[:space:]]*$' AS a_fixed_point,
           '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$' AS a_number
    FROM raw_taps
)
SELECT *,
       nullif(regexp_extract(zone_raw, an_integer, 1), '') AS zone_integer,
       nullif(regexp_extract(card_serial, an_integer, 1), '') AS card_integer,
       nullif(regexp_extract(maybe_num, an_integer, 1), '') AS maybe_integer,
       nullif(regexp_extract(zone_raw, a_fixed_point, 1), '') AS zone_fixed_point,
       nullif(regexp_extract(card_serial, a_fixed_point, 1), '') AS card_fixed_point,
       nullif(regexp_extract(maybe_num, a_fixed_point, 1), '') AS maybe_fixed_point,
       nullif(regexp_extract(fare_text, a_number, 1), '') AS fare_number,
       nullif(regexp_extract(maybe_num, a_number, 1), '') AS maybe_number
FROM spellings
