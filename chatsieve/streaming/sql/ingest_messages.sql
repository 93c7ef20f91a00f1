SELECT ts::DATE AS sent_on, partition_id, count(*) AS messages, min(seq) AS min_seq,
       max(seq) AS max_seq, count(DISTINCT sender) AS senders,
       coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM ${decode_messages}
GROUP BY ALL
