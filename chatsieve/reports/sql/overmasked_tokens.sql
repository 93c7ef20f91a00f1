SELECT token, masked_token, occurrences, messages
FROM ${masked_tokens}
WHERE masked_token <> token AND regexp_matches(masked_token, '\p{L}')
