WITH states AS (
    SELECT block_key, ts,
           arg_max_null(reason, seq) OVER (PARTITION BY block_key ORDER BY ts) AS in_force
    FROM block_log
    WHERE block_key IS NOT NULL
), switches AS (
    SELECT * FROM (SELECT DISTINCT * FROM states)
    QUALIFY (in_force IS NULL) <> (lag(in_force) OVER (PARTITION BY block_key ORDER BY ts) IS NULL)
)
SELECT block_key, ts AS blocked_from,
       lead(ts) OVER (PARTITION BY block_key ORDER BY ts) AS blocked_until, in_force AS first_reason
FROM switches
QUALIFY in_force IS NOT NULL
