-- Division by counts that may be zero, and multiplication by numbers held as text.
SELECT tap_id,
       TRY_CAST(total_taps::HUGEINT // nullif(active_vehicles, 0) AS BIGINT) AS quotient,
       (total_taps::HUGEINT % nullif(active_vehicles, 0))::BIGINT AS remainder,
       total_taps / nullif(active_vehicles, 0) AS ratio,
       revenue * 1.05::DOUBLE AS grossed_up,
       revenue * TRY_CAST(maybe_number AS DOUBLE) AS scaled_revenue
FROM ${numeric_texts}
