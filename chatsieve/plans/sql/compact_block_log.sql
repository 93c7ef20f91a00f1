SELECT block_key, seq, ts, reason
FROM block_log
WHERE block_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY block_key ORDER BY seq DESC) = 1
    AND (reason IS NOT NULL OR ts >= (SELECT max(ts) FROM block_log) - INTERVAL 24 HOUR)
