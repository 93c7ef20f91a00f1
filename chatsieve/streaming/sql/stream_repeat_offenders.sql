WITH triggering AS (
    SELECT sender, seq, ts, count(*) OVER (PARTITION BY sender) AS strikes
    FROM ${messages_judged_now}
    WHERE sender IS NOT NULL AND is_changed
    QUALIFY ts <= lag(ts, 2) OVER (PARTITION BY sender ORDER BY ts, seq) + INTERVAL 24 HOUR
)
SELECT sender, seq AS flagged_seq, ts AS flagged_at, strikes
FROM triggering
QUALIFY row_number() OVER (PARTITION BY sender ORDER BY ts, seq) = 1
