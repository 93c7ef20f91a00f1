SELECT partition_id, seq, ts, octet_length(record_value)::INT AS value_bytes
FROM ${classified_records}
WHERE status <> 'empty'
