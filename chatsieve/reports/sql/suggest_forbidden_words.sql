WITH labelled AS (
    SELECT * FROM chat_messages JOIN ${message_labels} USING (seq)
), counted AS (
    SELECT token, count(*) FILTER (abusive) AS abusive_messages,
           count(*) FILTER (NOT abusive) AS other_messages
    FROM (SELECT abusive, unnest(list_distinct(${text_tokens})) AS token FROM labelled)
    WHERE token IN (SELECT token FROM ${masked_tokens} WHERE masked_token = token)
    GROUP BY token
    HAVING count(*) >= 5
)
SELECT token,
       row_number() OVER (ORDER BY (abusive_messages + 1) / (other_messages + 1) DESC, token)::INT
           AS place,
       abusive_messages, other_messages,
       ((abusive_messages + 1) / (SELECT count(*) + 2 FROM labelled WHERE abusive))
           / ((other_messages + 1) / (SELECT count(*) + 2 FROM labelled WHERE NOT abusive)) AS lift
FROM counted
QUALIFY place <= 50
