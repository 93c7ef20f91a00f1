WITH stopped AS (
    SELECT partition_id, outcome,
           min(seq) FILTER (outcome = 'invalid') OVER (PARTITION BY partition_id) AS stop_seq,
           coalesce(seq < stop_seq, true) AS processed
    FROM ${records_judged_now}
)
SELECT partition_id, stop_seq,
       count(*) FILTER (processed AND outcome IN ('masked', 'clean')) AS delivered,
       count(*) FILTER (processed AND outcome = 'masked') AS masked,
       count(*) FILTER (processed AND outcome = 'blocked') AS blocked,
       count(*) FILTER (processed AND outcome = 'empty') AS empty,
       count(*) FILTER (NOT processed) AS unprocessed
FROM stopped
GROUP BY ALL
