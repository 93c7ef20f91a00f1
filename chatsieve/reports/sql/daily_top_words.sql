WITH shortlisted AS (SELECT *, ${words_then} AS words FROM ${drop_blocked_as_of} m),
hits AS MATERIALIZED (
    SELECT ts::DATE AS sent_on, word, count(*) AS messages
    FROM ${word_turns}
    WHERE len(pieces) > 1
    GROUP BY ALL
)
SELECT today.sent_on,
       row_number() OVER (PARTITION BY today.sent_on ORDER BY today.messages DESC, today.word)::INT
           AS place,
       today.word, today.messages, coalesce(earlier.messages, 0) AS previous_messages
FROM hits today
LEFT JOIN hits earlier ON earlier.word = today.word AND earlier.sent_on = today.sent_on - 1
QUALIFY place <= 10
