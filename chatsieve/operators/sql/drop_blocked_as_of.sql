SELECT * FROM chat_messages m WHERE NOT ${blocked_then}
