SELECT topic, partition_id, seq, ts,
       ${key_text} AS rule_key,
       ${value_text} AS rule_value,
       CASE WHEN record_key IS NULL THEN 'skip' WHEN record_value IS NULL THEN 'delete' ELSE 'put' END
           AS effect
FROM rule_records
