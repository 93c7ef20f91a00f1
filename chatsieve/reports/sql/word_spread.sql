-- The exact counts that the sketches per word estimate.
SELECT word, count(*) AS messages, count(DISTINCT sender) AS senders,
       count(DISTINCT receiver) AS receivers
FROM ${word_uses}
WHERE word IN (SELECT word FROM ${current_words} WHERE active)
GROUP BY word
