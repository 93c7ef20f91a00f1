WITH block_log AS (SELECT seq, ts, ${message_key} AS block_key, reason FROM block_requests),
word_log AS (SELECT * FROM word_proposals)
SELECT seq, sender, receiver, masked_text AS text FROM ${messages_judged_now} WHERE NOT is_blocked
