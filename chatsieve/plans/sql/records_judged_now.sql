WITH prepared AS (
    SELECT *, ${words_now} AS words,
           ${message_key} IN (SELECT block_key FROM ${current_blocks}) AS is_blocked
    FROM ${classified_records} m
)
SELECT *, ${outcome} AS outcome FROM (SELECT *, ${masked_text} AS masked_text FROM prepared)
