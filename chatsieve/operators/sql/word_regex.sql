-- Expression: a pattern for the literal w that ignores the case of ASCII letters only.
array_to_string(list_transform(regexp_extract_all(w, '(?s).'), lambda c:
    CASE WHEN regexp_matches(c, '[A-Za-z]') THEN '[' || lower(c) || upper(c) || ']'
         ELSE printf('\x{%x}', unicode(c)) END), '')
