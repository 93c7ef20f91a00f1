-- Expression: the length of w in UTF-16 units.
length(regexp_replace(w, '[\x{10000}-\x{10FFFF}]', '..', 'g'))
