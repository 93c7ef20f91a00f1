SELECT m.seq, block_key,
       arg_max_null(reason, b.seq) FILTER (b.ts <= m.ts - INTERVAL 5 SECOND) IS NOT NULL
           AS blocked_before,
       arg_max_null(reason, b.seq) FILTER (b.ts <= m.ts) IS NOT NULL AS blocked_at,
       arg_max_null(reason, b.seq) FILTER (b.ts <= m.ts + INTERVAL 5 SECOND) IS NOT NULL
           AS blocked_after
FROM chat_messages m
JOIN block_log b ON block_key = ${message_key}
GROUP BY ALL
HAVING blocked_before <> blocked_at OR blocked_at <> blocked_after
