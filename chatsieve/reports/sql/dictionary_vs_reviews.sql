SELECT date_trunc('week', ts)::DATE AS week_start,
       count(*) FILTER (is_changed AND abusive) AS caught,
       count(*) FILTER (is_changed AND NOT abusive) AS false_alarms,
       count(*) FILTER (NOT is_changed AND abusive) AS missed,
       count(*) FILTER (NOT is_changed AND NOT abusive) AS clean,
       caught / nullif(caught + false_alarms, 0) AS flag_precision,
       caught / nullif(caught + missed, 0) AS flag_recall
FROM ${messages_judged_then} JOIN ${message_labels} USING (seq)
GROUP BY week_start
