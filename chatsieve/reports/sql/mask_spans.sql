WITH shortlisted AS (SELECT *, ${words_now} AS words FROM chat_messages m),
matches AS (SELECT *, unnest(range(1, len(pieces))) AS nth FROM ${word_turns})
SELECT seq, word,
       (list_sum(list_transform(pieces[:nth], lambda w: ${word_units})) + (nth - 1) * units)::INT
           AS start_unit,
       units::INT AS units
FROM matches
