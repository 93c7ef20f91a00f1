SELECT block_key, count(DISTINCT (receiver, sender)) AS pairs, count(*) AS messages,
       bool_or(block_reason IS NOT NULL) AS blocked
FROM ${lookup_blocks}
GROUP BY ALL
HAVING pairs > 1
