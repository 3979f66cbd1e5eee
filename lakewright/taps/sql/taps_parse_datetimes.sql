-- Date, timestamp and epoch seconds of each tap.
SELECT tap_id,
       CASE WHEN regexp_full_match(tap_day, '\d{4}-\d\d-\d\d') AND tap_day >= '0001'
            THEN TRY_CAST(tap_day AS DATE) END AS tap_date,
       CASE WHEN regexp_full_match(tap_time, '\d\d:[0-5]\d:[0-5]\d') AND tap_time < '24'
            THEN tap_date + TRY_CAST(tap_time AS TIME) END AS tapped_at,
       epoch(tapped_at)::BIGINT AS epoch_seconds
FROM raw_taps
