WITH entries AS (
    SELECT 'blocked-users' AS topic, block_key AS rule_key, reason AS rule_value, false AS is_new
    FROM ${current_blocks}
    UNION ALL
    SELECT 'forbidden-words', word, flag, false FROM ${current_words}
    UNION ALL
    SELECT *, true FROM ${winning_rule_records} WHERE topic IN ('blocked-users', 'forbidden-words')
)
SELECT topic, rule_key, rule_value
FROM entries
QUALIFY row_number() OVER (PARTITION BY topic, rule_key ORDER BY is_new DESC) = 1
    AND rule_value IS NOT NULL
