WITH folded AS MATERIALIZED (
    SELECT seq, regexp_replace(translate(lower(text), '01345', 'oieas'), '[^\p{L}*]', '', 'g') AS text
    FROM ${mask_words}
)
SELECT seq, word, len(string_split(text, lower(word))) - 1 AS occurrences
FROM folded JOIN ${long_active_words} ON contains(text, lower(word))
