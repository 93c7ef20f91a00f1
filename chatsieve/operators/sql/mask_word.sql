SELECT seq, words[1] AS word, ${masked_text} AS text
FROM (SELECT seq, text, [unnest(['uzu', 'vex.q', '$9z', 'drüx', '🦂'])] AS words FROM chat_messages)
WHERE ${masked_text} <> text
