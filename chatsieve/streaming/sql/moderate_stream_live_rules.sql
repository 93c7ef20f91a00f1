-- Each record is judged as of the last instant of its week.
WITH weekly AS (
    SELECT partition_id, seq, sender, receiver, text, date_trunc('week', d.ts)::DATE AS week_start,
           week_start + INTERVAL 7 DAY - INTERVAL 1 MICROSECOND AS ts
    FROM ${decode_messages} d
)
SELECT partition_id, seq, week_start, sender, receiver, ${masked_text} AS text
FROM (SELECT *, ${words_then} AS words FROM weekly m WHERE NOT ${blocked_then})
