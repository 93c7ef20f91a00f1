SELECT block_key, reason, seq, ts
FROM block_log
WHERE block_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY block_key ORDER BY seq DESC) = 1 AND reason IS NOT NULL
