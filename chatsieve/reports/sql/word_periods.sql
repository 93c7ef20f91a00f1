SELECT s.*, count(u.seq) AS messages
FROM ${word_spans} s
LEFT JOIN ${word_uses} u
       ON u.word = s.word AND ts >= active_from AND coalesce(ts < active_until, true)
GROUP BY ALL
