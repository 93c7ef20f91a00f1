WITH merged AS (
    SELECT coalesce(block_key, rule_key) AS block_key, reason AS was,
           if(rule_key IS NULL, reason, rule_value) AS now
    FROM ${current_blocks}
    FULL JOIN (SELECT * FROM ${winning_rule_records} WHERE topic = 'blocked-users')
           ON block_key = rule_key
)
SELECT block_key, now AS reason,
       CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted'
            WHEN was <> now THEN 'updated' ELSE 'unchanged' END AS change
FROM merged
WHERE coalesce(was, now) IS NOT NULL
