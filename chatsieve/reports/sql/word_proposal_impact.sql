WITH edits AS (
    SELECT word, arg_max_null(flag, seq) IS NOT DISTINCT FROM 'yes' AS activates
    FROM word_proposals
    WHERE word IS NOT NULL
    GROUP BY word
    HAVING activates <> (word IN (SELECT word FROM ${current_words} WHERE active))
), shortlisted AS MATERIALIZED (
    SELECT *, ${masked_text} AS masked_now FROM (SELECT *, ${words_now} AS words FROM chat_messages m)
), trials AS (
    SELECT d.word AS edited, sender, text, masked_now,
           if(activates, list_sort(list_append(coalesce(m.words, []), d.word)),
              list_filter(m.words, lambda other: other <> d.word)) AS words
    FROM shortlisted m JOIN edits d ON ${may_match}
), affected AS (
    SELECT edited, sender FROM trials WHERE ${masked_text} <> masked_now
)
SELECT word, if(activates, 'activate', 'deactivate') AS change,
       count(edited) AS messages, count(DISTINCT sender) AS senders
FROM edits LEFT JOIN affected ON edited = word
GROUP BY ALL
