SELECT m.*, b.reason AS block_reason FROM ${block_key} m LEFT JOIN ${current_blocks} b USING (block_key)
