WITH RECURSIVE links AS MATERIALIZED ${open_links},
accounts AS MATERIALIZED (
    SELECT account, count(*) OVER () AS n,
           (SELECT count(*) FROM links WHERE sender = account) AS out_links,
           (SELECT count(*) FROM links WHERE receiver = account) AS in_links
    FROM (SELECT sender AS account FROM chat_messages UNION SELECT receiver FROM chat_messages)
    WHERE account IS NOT NULL
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM accounts
    UNION ALL
    SELECT step + 1, account, n, out_links, in_links,
           0.15 / n + coalesce(handed, 0) + 0.85 * sum(if(out_links = 0, score, 0)) OVER () / n
    FROM scores
    LEFT JOIN (SELECT receiver AS account, sum(0.85 * score / out_links) AS handed
               FROM scores JOIN links ON sender = account GROUP BY receiver) USING (account)
    WHERE step < 20
)
SELECT account, score, in_links FROM scores WHERE step = 20
