SELECT seq, sender, receiver, ${message_key} AS block_key FROM chat_messages
