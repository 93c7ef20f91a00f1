-- The stored messages with what the current rules would do to them.
SELECT m.*, masked.text AS masked_text, masked.text IS DISTINCT FROM m.text AS is_changed,
       looked_up.block_reason IS NOT NULL AS is_blocked
FROM chat_messages m
JOIN ${mask_words} masked USING (seq)
JOIN ${lookup_blocks} looked_up USING (seq)
