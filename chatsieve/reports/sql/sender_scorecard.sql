SELECT sender, count(*) AS sent, count(DISTINCT receiver) AS receivers,
       count(*) FILTER (is_blocked) AS blocked,
       count(*) FILTER (is_changed AND NOT is_blocked) AS masked,
       count(DISTINCT receiver) FILTER (is_blocked) AS blocking_receivers,
       (blocked + masked) / sent AS trouble_share
FROM ${messages_judged_then}
WHERE sender IS NOT NULL
GROUP BY sender
