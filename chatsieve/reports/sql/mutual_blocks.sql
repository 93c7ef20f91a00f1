WITH pairs AS ${blocking_pairs}
SELECT a.blocker AS account_a, b.blocker AS account_b, a.ts AS a_blocked_at, b.ts AS b_blocked_at,
       CASE WHEN a.ts < b.ts THEN a.blocker WHEN b.ts < a.ts THEN b.blocker END AS first_blocker
FROM pairs a
JOIN pairs b ON a.blocker = b.blocked AND a.blocked = b.blocker AND a.blocker < b.blocker
