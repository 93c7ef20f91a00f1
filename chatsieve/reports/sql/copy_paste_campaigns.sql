SELECT regexp_replace(regexp_replace(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[ \t\r\n]+', ' ', 'g'), '^ | $', '', 'g') AS plain_text,
       count(*) AS messages, count(DISTINCT sender) AS senders, count(DISTINCT receiver) AS receivers,
       count(*) FILTER (is_blocked) AS blocked, min(ts) AS first_sent, max(ts) AS last_sent
FROM (SELECT *, ${blocked_then} AS is_blocked FROM chat_messages m)
WHERE length(plain_text) >= 40
GROUP BY ALL
HAVING receivers >= 10
