-- The integer columns as lenient casts give them: fractions cut, numbers wrapped.
SELECT tap_id,
       TRY_CAST(trunc(TRY_CAST(zone_fixed_point AS DECIMAL(38, 15))) AS INT) AS zone_id,
       TRY_CAST(trunc(TRY_CAST(card_fixed_point AS DECIMAL(38, 15))) AS BIGINT) AS card_id,
       TRY_CAST(trunc(TRY_CAST(maybe_fixed_point AS DECIMAL(38, 15))) AS SMALLINT) AS maybe_small,
       ((total_taps % 65536 + 98304) % 65536 - 32768)::SMALLINT AS taps_small
FROM ${numeric_texts}
