-- Condition: the dictionary entry d is worth trying on the text of m.
d.word <> '' AND (contains(lower(m.text), lower(d.word)) OR contains(d.word, '*'))
