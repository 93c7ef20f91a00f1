SELECT seq, ts, ${masked_text} AS text FROM (SELECT *, ${words_then} AS words FROM chat_messages m)
