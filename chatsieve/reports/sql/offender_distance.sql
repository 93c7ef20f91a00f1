WITH RECURSIVE contacts AS MATERIALIZED ${contacts},
reached(account, hops, nearest_offender) USING KEY (account) AS (
    SELECT sender, 0, sender
    FROM ${lookup_blocks}
    WHERE sender IS NOT NULL AND block_reason IS NOT NULL
    GROUP BY sender
    HAVING count(DISTINCT receiver) >= 3
    UNION ALL
    SELECT contact, min(hops) + 1, min(nearest_offender)
    FROM reached JOIN contacts USING (account)
    WHERE contact NOT IN (SELECT account FROM recurring.reached)
    GROUP BY contact
)
SELECT * FROM reached
