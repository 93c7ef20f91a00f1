WITH prepared AS (
    SELECT *, ${words_then} AS words, ${blocked_then} AS is_blocked FROM ${classified_records} m
)
SELECT *, ${outcome} AS outcome FROM (SELECT *, ${masked_text} AS masked_text FROM prepared)
