-- Expression: the runs of letters in the column text, with ASCII letters lower-cased.
regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\p{L}+')
