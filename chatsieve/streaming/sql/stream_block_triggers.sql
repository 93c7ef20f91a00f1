SELECT m.seq AS message_seq, b.seq AS block_seq, block_key, reason,
       (epoch_us(b.ts) - epoch_us(m.ts)) // 1000 AS delay_ms
FROM chat_messages m
JOIN (SELECT DISTINCT * FROM block_log WHERE reason IS NOT NULL) b
  ON block_key = ${message_key} AND b.ts > m.ts AND b.ts <= m.ts + INTERVAL 10 MINUTE
