-- One line of text per timing point.
SELECT regexp_replace(measurement, '([, ])', '\\\1', 'g')
       || coalesce(',api=' || regexp_replace(nullif(tag_api, ''), '([, =])', '\\\1', 'g'), '')
       || coalesce(',cache=' || regexp_replace(nullif(tag_cache, ''), '([, =])', '\\\1', 'g'), '')
       || coalesce(',coalesce=' || regexp_replace(nullif(tag_coalesce, ''), '([, =])', '\\\1', 'g'), '')
       || coalesce(',custom=' || regexp_replace(nullif(tag_custom, ''), '([, =])', '\\\1', 'g'), '')
       || coalesce(',format=' || regexp_replace(nullif(tag_format, ''), '([, =])', '\\\1', 'g'), '')
       || coalesce(',mode=' || regexp_replace(nullif(tag_mode, ''), '([, =])', '\\\1', 'g'), '')
       || ' ' || string_agg(
           regexp_replace(field_name, '([, =])', '\\\1', 'g')
           || '=' || rtrim(rtrim(printf('%.3f', field_value), '0'), '.'),
           ',' ORDER BY field_name
       )
       || ' ' || epoch_ns(point_time) AS line_text
FROM run_points
GROUP BY point_time, measurement, tag_mode, tag_api, tag_format, tag_cache, tag_coalesce, tag_custom
