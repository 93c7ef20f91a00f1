SELECT partition_id, seq, sender, receiver, masked_text AS text
FROM ${records_judged_now}
WHERE outcome IN ('masked', 'clean')
