-- Expression: the column record_key as text.
list_transform([record_key], lambda b: ${repaired_text})[1]
