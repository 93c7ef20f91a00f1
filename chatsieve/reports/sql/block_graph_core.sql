WITH RECURSIVE pairs AS ${blocking_pairs},
opponents AS MATERIALIZED (
    SELECT blocker AS account, blocked AS opponent FROM pairs UNION SELECT blocked, blocker FROM pairs
), removed(account, step) USING KEY (account) AS (
    SELECT account, 0 FROM opponents GROUP BY account HAVING count(*) < 3
    UNION ALL
    SELECT account, (SELECT max(step) + 1 FROM removed)
    FROM opponents
    WHERE account NOT IN (SELECT account FROM recurring.removed)
    GROUP BY account
    HAVING count(*) FILTER (opponent NOT IN (SELECT account FROM recurring.removed)) < 3
)
SELECT account, count(*) FILTER (opponent NOT IN (SELECT account FROM removed)) AS core_opponents,
       count(*) AS all_opponents
FROM opponents ANTI JOIN removed USING (account)
GROUP BY account
