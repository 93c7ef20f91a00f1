-- One edit apart: after their common start, the rest is equal once a letter is skipped.
WITH targets AS (
    SELECT word, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS target,
           unnest(range(length(word) + 1)) AS same
    FROM ${long_active_words}
), tokens AS (
    SELECT *, unnest(range(least(length(token), (SELECT max(same) FROM targets)) + 1)) AS same
    FROM ${masked_tokens}
    WHERE masked_token = token
)
SELECT DISTINCT token, word, messages, senders
FROM tokens t JOIN targets w ON left(token, t.same) = left(target, w.same)
WHERE token <> target
  AND (substr(token, t.same + 2) = substr(target, t.same + 2)
       OR substr(token, t.same + 1) = substr(target, t.same + 2)
       OR substr(token, t.same + 2) = substr(target, t.same + 1))
