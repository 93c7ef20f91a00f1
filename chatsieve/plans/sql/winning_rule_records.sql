SELECT topic, rule_key, rule_value
FROM ${read_changelog}
WHERE rule_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, rule_key ORDER BY seq DESC, partition_id DESC) = 1
