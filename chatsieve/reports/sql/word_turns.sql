-- One row per word to try on each row of shortlisted, with the pieces into which the word's
-- matches cut the text as the earlier words left it.
WITH turns AS (
    SELECT seq, ts, text, words[turn] AS w, words[:turn - 1] AS earlier
    FROM (SELECT *, generate_subscripts(words, 1) AS turn FROM shortlisted)
), texts AS (
    SELECT seq, ts, w AS word, ${word_regex} AS regex, ${word_units} AS units, text, earlier AS words
    FROM turns
)
SELECT seq, ts, word, units, regexp_split_to_array(${masked_text}, regex) AS pieces FROM texts
