-- Each tap's stop, and the last value of each of its tags.
SELECT tap_id, stops[stop_pos] AS stop_name,
       [[tag FOR tag IN tap_tags IF tag.tag_name = name][-1]
        FOR name IN list_sort(list_distinct([tag.tag_name FOR tag IN tap_tags]))] AS tags
FROM raw_taps
