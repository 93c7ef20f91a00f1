-- Expression: the bytes b as UTF-8, each malformed sequence replaced with U+FFFD.
decode(unhex(array_to_string(list_transform(
    regexp_extract_all(hex(b),
        '(?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..)'),
    lambda piece: if(try(decode(unhex(piece))) IS NULL, 'EFBFBD', piece)), '')))
