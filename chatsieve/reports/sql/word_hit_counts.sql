WITH shortlisted AS (SELECT *, ${words_now} AS words FROM chat_messages m),
turns AS MATERIALIZED ${word_turns}
SELECT word,
       (SELECT count(*) FROM ${word_uses} u WHERE u.word = d.word) AS containing,
       (SELECT count(*) FROM turns WHERE turns.word = d.word AND len(pieces) > 1) AS matched,
       (SELECT coalesce(sum(len(pieces) - 1), 0)::BIGINT FROM turns WHERE turns.word = d.word)
           AS replacements
FROM ${current_words} d
WHERE active
