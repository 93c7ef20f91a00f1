-- The pairs that the block risk model scores, and whether each got a block in the following week.
WITH first_blocks AS (
    SELECT block_key, min(ts) AS blocked_at FROM block_log WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT receiver, sender, coalesce(blocked_at < DATE '2025-03-31', false) AS is_positive
FROM chat_messages
LEFT JOIN first_blocks ON block_key = ${message_key}
WHERE receiver IS NOT NULL AND sender IS NOT NULL AND ts < DATE '2025-03-24'
  AND coalesce(blocked_at >= DATE '2025-03-24', true)
