WITH objects AS (
    SELECT *, try(decode(record_value)) AS json,
           regexp_extract(json, '^[ \t\r\n]*\{(?:[ \t\r\n]*|' || ${json_member}
                                || '(?:,' || ${json_member} || ')*)\}') AS flat_object
    FROM message_records
), members AS (
    SELECT *,
           list_reverse(list_transform(regexp_extract_all(flat_object, ${json_member}, 1),
                                       lambda name: json_extract_string(name, '$'))) AS names,
           list_reverse(list_transform(regexp_extract_all(flat_object, ${json_member}, 2),
               lambda v: if(v[1] = '"', json_extract_string(v, '$'), nullif(v, 'null')))) AS scalars
    FROM objects
)
SELECT partition_id, seq, ts, record_value, json,
       CASE WHEN record_value IS NULL OR regexp_matches(json, '^$|^[ \t\r\n]*null\b') THEN 'empty'
            WHEN flat_object <> '' AND list_has_all(['text', 'receiver'], names) THEN 'ok'
            ELSE 'invalid' END AS status,
       ${key_text} AS sender,
       if(status = 'ok', scalars[list_position(names, 'receiver')], NULL) AS receiver,
       if(status = 'ok', scalars[list_position(names, 'text')], NULL) AS text
FROM members
