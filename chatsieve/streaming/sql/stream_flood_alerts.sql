SELECT sender, window_start, count(DISTINCT receiver) AS receivers, count(*) AS messages
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
      FROM chat_messages)
WHERE sender IS NOT NULL
GROUP BY ALL
HAVING receivers >= 10
