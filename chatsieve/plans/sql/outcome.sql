-- Expression: the outcome of a record with the columns status, is_blocked, text and masked_text.
CASE WHEN status <> 'ok' THEN status WHEN is_blocked THEN 'blocked'
     WHEN masked_text <> text THEN 'masked' ELSE 'clean' END
