-- The last stated value of each field. Control characters stand in for escaped separators.
WITH masked AS (
    SELECT line_id,
           chr(1) || chr(2) || chr(3) AS stand_ins,
           replace(replace(replace(line_text, '\,', chr(1)), '\ ', chr(2)), '\=', chr(3)) AS text
    FROM point_lines
), parts AS (
    SELECT line_id,
           stand_ins,
           string_split(split_part(text, ' ', 1), ',') AS series,
           string_split(split_part(text, ' ', 2), ',') AS fields,
           split_part(text, ' ', 3) AS nanoseconds
    FROM masked
    WHERE regexp_full_match(
        text, '[^#, =][^, =]*(,[^, =]+=[^, =]+)* [^, =]+=-?\d+(\.\d+)?(,[^, =]+=-?\d+(\.\d+)?)* \d{19}'
    )
), keyed AS (
    SELECT *,
           [split_part(tag, '=', 1) FOR tag IN series[2:]] AS tag_keys,
           [split_part(tag, '=', 2) FOR tag IN series[2:]] AS tag_values,
           [split_part(field, '=', 1) FOR field IN fields] AS names
    FROM parts
), stated AS (
    SELECT *, unnest(fields) AS field
    FROM keyed
    WHERE list_unique(tag_keys) = len(tag_keys) AND list_unique(names) = len(names)
)
SELECT make_timestamp(left(nanoseconds, 16)::BIGINT) AS point_time,
       translate(series[1], stand_ins, ', =') AS measurement,
       translate(tag_values[list_position(tag_keys, 'mode')], stand_ins, ', =') AS tag_mode,
       translate(tag_values[list_position(tag_keys, 'api')], stand_ins, ', =') AS tag_api,
       translate(tag_values[list_position(tag_keys, 'format')], stand_ins, ', =') AS tag_format,
       translate(tag_values[list_position(tag_keys, 'cache')], stand_ins, ', =') AS tag_cache,
       translate(tag_values[list_position(tag_keys, 'coalesce')], stand_ins, ', =') AS tag_coalesce,
       translate(tag_values[list_position(tag_keys, 'custom')], stand_ins, ', =') AS tag_custom,
       translate(split_part(field, '=', 1), stand_ins, ', =') AS field_name,
       arg_max(split_part(field, '=', 2)::DOUBLE, line_id) AS field_value
FROM stated
GROUP BY ALL
