SELECT split_part(block_key, ':', 1) AS blocker, split_part(block_key, ':', 2) AS blocked, ts
FROM ${current_blocks}
WHERE regexp_full_match(block_key, '[^:]+:[^:]+') AND blocker <> blocked
