SELECT seq, ts, 'messages' AS topic, sender AS record_key,
       json_object('text', text, 'receiver', receiver)::VARCHAR AS record_value
FROM chat_messages
