WITH paired AS (
    SELECT *, least(sender, receiver) AS account_a, greatest(sender, receiver) AS account_b
    FROM ${messages_judged_now}
    WHERE sender IS NOT NULL AND receiver IS NOT NULL
), gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY account_a, account_b ORDER BY ts) + INTERVAL 30 MINUTE
              AS opens
    FROM paired
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_a, account_b ORDER BY ts) AS session
    FROM gaps
)
SELECT account_a, account_b, min(ts) AS started, max(ts) AS ended, count(*) AS messages,
       count(*) FILTER (sender = account_a) AS sent_by_a, count(*) FILTER (is_changed) AS masked
FROM numbered
GROUP BY account_a, account_b, session
