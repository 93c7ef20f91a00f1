WITH decided AS (
    SELECT r.*, m.marker AS verdict
    FROM (SELECT * FROM broker_records WHERE marker IS NULL) r
    ASOF LEFT JOIN (SELECT * FROM broker_records WHERE marker IS NOT NULL) m
        ON r.partition_id = m.partition_id AND r.producer_id = m.producer_id AND r.seq < m.seq
), readable AS (
    SELECT * FROM decided
    QUALIFY NOT bool_or(producer_id IS NOT NULL AND verdict IS NULL)
        OVER (PARTITION BY partition_id ORDER BY seq)
)
SELECT partition_id, seq, ts, coalesce(octet_length(record_value), 0)::INTEGER AS value_bytes
FROM readable
WHERE producer_id IS NULL OR verdict = 'commit'
