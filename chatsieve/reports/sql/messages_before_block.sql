SELECT block_key, blocked_from,
       row_number() OVER (PARTITION BY block_key, blocked_from ORDER BY ts DESC, seq DESC)::INT
           AS recency,
       seq, ts, text
FROM chat_messages
JOIN ${block_periods} ON block_key = ${message_key} AND ts < blocked_from
QUALIFY recency <= 3
