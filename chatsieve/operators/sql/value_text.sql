-- Expression: the column record_value as text.
list_transform([record_value], lambda b: ${repaired_text})[1]
