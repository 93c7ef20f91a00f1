-- The stored messages with what the rules of their time did to them.
SELECT m.*, masked.text AS masked_text, masked.text IS DISTINCT FROM m.text AS is_changed,
       ${blocked_then} AS is_blocked
FROM chat_messages m
JOIN ${mask_words_as_of} masked USING (seq)
