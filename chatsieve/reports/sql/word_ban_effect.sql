WITH bans AS (SELECT word, min(active_from) AS banned_at FROM ${word_spans} GROUP BY word)
SELECT word, banned_at,
       count(*) FILTER (ts < banned_at) AS total_before,
       count(*) FILTER (ts >= banned_at) AS total_after,
       count(*) FILTER (ts < banned_at AND is_use) AS uses_before,
       count(*) FILTER (ts >= banned_at AND is_use) AS uses_after,
       (uses_after / total_after) / (nullif(uses_before, 0) / total_before) AS rate_ratio
FROM bans
JOIN chat_messages ON ts >= banned_at - INTERVAL 168 HOUR AND ts < banned_at + INTERVAL 168 HOUR
LEFT JOIN (SELECT seq, word, true AS is_use FROM ${word_uses}) USING (seq, word)
GROUP BY word, banned_at
HAVING total_before > 0 AND total_after > 0
