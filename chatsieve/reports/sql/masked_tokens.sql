-- Every distinct token of the stored messages, masked on its own, with its counts.
WITH vocabulary AS (
    SELECT token AS text, count(*) AS occurrences, count(DISTINCT seq) AS messages,
           count(DISTINCT sender) AS senders
    FROM (SELECT seq, sender, unnest(${text_tokens}) AS token FROM chat_messages)
    GROUP BY ALL
)
SELECT text AS token, ${masked_text} AS masked_token, occurrences, messages, senders
FROM (SELECT *, ${words_now} AS words FROM vocabulary m)
