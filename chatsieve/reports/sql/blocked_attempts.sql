SELECT block_key, blocked_from, count(*) AS attempts, min(ts) AS first_attempt,
       max(ts) AS last_attempt, count(DISTINCT ts::DATE) AS active_days
FROM chat_messages
JOIN ${block_periods}
  ON block_key = ${message_key} AND ts >= blocked_from AND coalesce(ts < blocked_until, true)
GROUP BY ALL
