SELECT ${key_text} AS sender, count(*) AS records, sum(count(*)) OVER ()::BIGINT AS total_records
FROM message_records
WHERE record_key IS NOT NULL
GROUP BY 1
QUALIFY records * 500 >= total_records
