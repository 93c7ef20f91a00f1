SELECT ts::DATE AS sent_on, count(*) AS records,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'empty') AS empty,
       count(*) FILTER (outcome = 'blocked') AS blocked,
       count(*) FILTER (outcome = 'masked') AS masked,
       count(*) FILTER (outcome = 'clean') AS clean
FROM ${records_judged_then}
GROUP BY ALL
