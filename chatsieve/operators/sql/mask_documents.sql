WITH masked AS (
    SELECT doc_id, text AS original, ${masked_text} AS result
    FROM (SELECT *, ${words_now} AS words FROM documents m)
)
SELECT doc_id, result AS text,
       coalesce(len(string_split(result, '*')) - len(string_split(original, '*')), 0) AS masked_units
FROM masked
