SELECT partition_id, seq, ts::DATE AS sent_on, sender, receiver, masked_text AS text
FROM ${records_judged_then}
WHERE outcome IN ('masked', 'clean')
