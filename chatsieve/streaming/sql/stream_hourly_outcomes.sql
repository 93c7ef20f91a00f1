SELECT date_trunc('hour', ts) AS hour_start, outcome, count(*) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM ${records_judged_now}
GROUP BY ALL
