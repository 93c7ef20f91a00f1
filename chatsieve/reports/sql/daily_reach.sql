-- The exact counts that the daily sketches estimate.
WITH judged AS (SELECT ts::DATE AS day, sender, ${blocked_then} AS is_blocked FROM chat_messages m)
SELECT sent_on, count(*) FILTER (day = sent_on) AS messages,
       count(DISTINCT sender) FILTER (day = sent_on) AS senders,
       count(DISTINCT sender) FILTER (day = sent_on AND is_blocked) AS blocked_senders,
       count(DISTINCT sender) AS senders_7d,
       count(DISTINCT sender) FILTER (is_blocked) AS blocked_senders_7d
FROM (SELECT DISTINCT day AS sent_on FROM judged)
JOIN judged ON day BETWEEN sent_on - 6 AND sent_on
GROUP BY sent_on
