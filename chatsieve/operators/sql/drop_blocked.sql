SELECT m.* FROM chat_messages m ANTI JOIN ${current_blocks} b ON b.block_key = ${message_key}
