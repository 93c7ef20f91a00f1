WITH measured AS (
    SELECT partition_id, octet_length(record_value) AS bytes,
           count(record_key) OVER (PARTITION BY partition_id, record_key) AS key_records,
           epoch_us(max(ts) OVER (PARTITION BY partition_id ORDER BY seq)) - epoch_us(ts) AS late_us
    FROM message_records
)
SELECT partition_id, count(*) AS records, coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
       max(key_records) AS top_key_records, count(*) FILTER (late_us > 3600000000) AS late_records,
       max(late_us) // 1000 AS max_lateness_ms
FROM measured
GROUP BY ALL
