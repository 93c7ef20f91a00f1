-- Whether the message m was blocked at its ts.
SELECT arg_max_null(b.reason, b.seq) IS NOT NULL
FROM block_log b
WHERE b.block_key = ${message_key} AND b.ts <= m.ts
