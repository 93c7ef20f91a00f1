WITH wanted AS (
    SELECT ${message_key} AS block_key, arg_max_null(reason, seq) AS wish
    FROM block_requests
    GROUP BY ALL
)
SELECT w.block_key,
       CASE WHEN wish IS NOT NULL AND reason IS NULL THEN 'block'
            WHEN wish IS NULL AND reason IS NOT NULL THEN 'unblock' ELSE 'none' END AS effect,
       count(m.seq) AS messages, max(m.ts) AS last_message
FROM wanted w
LEFT JOIN ${current_blocks} b ON b.block_key = w.block_key
LEFT JOIN chat_messages m ON ${message_key} = w.block_key
GROUP BY ALL
