SELECT message_seq AS seq, arg_max(abusive, review_id) AS abusive
FROM message_reviews
WHERE abusive IS NOT NULL
GROUP BY ALL
