-- Expression: the column text, masked with each word of the list column words in turn.
list_reduce(list_prepend(text, coalesce(words, [])), lambda t, w:
    regexp_replace(t, ${word_regex}, repeat('*', ${word_units}), 'g'))
