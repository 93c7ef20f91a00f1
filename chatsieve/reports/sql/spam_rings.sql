WITH RECURSIVE sent AS (
    SELECT DISTINCT sender, text FROM chat_messages WHERE length(text) >= 40
), links AS MATERIALIZED (
    SELECT DISTINCT a.sender, b.sender AS other
    FROM sent a JOIN sent b ON a.text = b.text AND a.sender <> b.sender
), reachable AS (
    SELECT sender, other FROM links
    UNION
    SELECT r.sender, l.other FROM reachable r JOIN links l ON l.sender = r.other
)
SELECT sender, min(other) AS ring, count(*) AS ring_size FROM reachable GROUP BY sender
