SELECT 'blocked-users' AS topic, seq, ts, ${message_key} AS record_key, reason AS record_value
FROM block_requests
UNION
SELECT 'forbidden-words', seq, ts, word, flag FROM word_proposals
