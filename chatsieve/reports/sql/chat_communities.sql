WITH RECURSIVE contacts AS MATERIALIZED ${contacts},
voters AS MATERIALIZED (SELECT * FROM contacts UNION SELECT account, account FROM contacts),
labels AS (
    SELECT DISTINCT 0 AS step, account, account AS label FROM contacts
    UNION ALL
    SELECT step + 1, account, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, v.account, label, count(*) AS votes
          FROM voters v JOIN labels l ON l.account = v.contact
          WHERE step < 10
          GROUP BY ALL)
    GROUP BY step, account
), traffic AS (
    SELECT sender AS account, count(*) AS sent, count(*) FILTER (is_changed) AS masked
    FROM ${messages_judged_now}
    GROUP BY ALL
)
SELECT account, label AS community, count(*) OVER members AS community_size,
       sum(masked) OVER members / sum(sent) OVER members AS masked_share
FROM labels JOIN traffic USING (account)
WHERE step = 10
WINDOW members AS (PARTITION BY label)
