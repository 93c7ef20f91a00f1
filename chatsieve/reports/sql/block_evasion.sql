WITH judged AS MATERIALIZED (
    SELECT *, ${blocked_then} AS is_blocked FROM chat_messages m WHERE length(text) >= 20
)
SELECT stopped.sender AS blocked_sender, echo.sender AS other_sender,
       count(DISTINCT echo.seq) AS echoes, count(DISTINCT receiver) AS receivers,
       min(echo.ts) AS first_echo
FROM judged stopped
JOIN judged echo USING (receiver, text)
WHERE stopped.is_blocked AND NOT echo.is_blocked AND stopped.sender <> echo.sender
  AND echo.ts > stopped.ts AND echo.ts <= stopped.ts + INTERVAL 1 HOUR
GROUP BY ALL
