SELECT seq, sender, receiver, ${masked_text} AS text
FROM (SELECT *, ${words_now} AS words FROM chat_messages m)
