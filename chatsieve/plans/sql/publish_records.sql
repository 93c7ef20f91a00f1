SELECT * FROM ${publish_rules} UNION ALL BY NAME SELECT * FROM ${encode_messages}
