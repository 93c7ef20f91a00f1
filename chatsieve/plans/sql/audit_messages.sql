SELECT partition_id, seq, 'received' AS stage, status = 'ok' AS has_message, sender, receiver, text
FROM ${classified_records}
WHERE status <> 'invalid'
UNION ALL
SELECT partition_id, seq, 'delivered', true, sender, receiver, text FROM ${moderate}
