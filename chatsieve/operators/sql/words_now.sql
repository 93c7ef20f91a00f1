-- The currently forbidden words to try on the text of m, in masking order.
SELECT list(d.word ORDER BY encode(d.word)) FROM ${current_words} d WHERE d.active AND ${may_match}
