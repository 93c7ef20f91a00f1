SELECT receiver, row_number() OVER (PARTITION BY receiver ORDER BY ts DESC, seq DESC)::INT AS place,
       seq, ts, sender, masked_text AS text, count(*) OVER (PARTITION BY receiver) AS inbox_size
FROM ${messages_judged_now}
WHERE receiver IS NOT NULL AND NOT is_blocked
QUALIFY place <= 20
