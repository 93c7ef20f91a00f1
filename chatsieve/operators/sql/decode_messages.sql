SELECT partition_id, seq, ts, sender, receiver, text FROM ${classified_records} WHERE status = 'ok'
