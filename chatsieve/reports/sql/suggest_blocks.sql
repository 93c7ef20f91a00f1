WITH pairs AS (
    SELECT receiver, sender, count(*) AS offending, max(ts) AS last_offence,
           count(*) OVER (PARTITION BY sender) - 1 AS other_receivers
    FROM ${messages_judged_now}
    WHERE sender <> receiver AND is_changed AND NOT is_blocked
    GROUP BY receiver, sender
)
SELECT receiver, row_number() OVER (PARTITION BY receiver ORDER BY offending DESC, sender)::INT AS place,
       sender, offending, last_offence, other_receivers
FROM pairs
WHERE offending >= 2
QUALIFY place <= 3
