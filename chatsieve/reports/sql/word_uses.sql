-- Each stored message with each word of the log that its text holds, ignoring ASCII case.
WITH texts AS MATERIALIZED (
    SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM chat_messages
), needles AS MATERIALIZED (
    SELECT DISTINCT word,
           translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS needle
    FROM word_log
    WHERE word <> ''
)
SELECT seq, ts, sender, receiver, word FROM texts JOIN needles ON contains(folded, needle)
