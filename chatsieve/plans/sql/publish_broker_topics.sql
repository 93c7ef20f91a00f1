WITH stored AS (
    SELECT 'blocked-users' AS topic, seq AS log_offset,
           block_key AS record_key, reason AS record_value
    FROM block_log
    UNION
    SELECT 'forbidden-words', seq, word, flag FROM word_log
), appended AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY seq)
              + (SELECT coalesce(max(log_offset), -1) FROM stored WHERE topic = p.topic)
              AS log_offset
    FROM ${publish_records} p
), chained AS (
    SELECT *, lag(record_value) OVER (PARTITION BY topic, record_key ORDER BY log_offset)
              AS previous
    FROM (SELECT * FROM appended UNION ALL BY NAME SELECT * FROM stored)
)
SELECT topic, seq, ts, record_key, record_value, log_offset,
       if(topic <> 'messages' AND record_key IS NOT NULL, previous, NULL) AS replaced_value
FROM chained
WHERE seq IS NOT NULL
