SELECT seq,
       CASE WHEN was.is_blocked THEN 'insert' WHEN now.is_blocked THEN 'delete' ELSE 'update' END
           AS change,
       if(was.is_blocked, NULL, was.masked_text) AS old_text,
       if(now.is_blocked, NULL, now.masked_text) AS new_text
FROM ${messages_judged_then} was
JOIN ${messages_judged_now} now USING (seq)
WHERE was.is_blocked <> now.is_blocked OR old_text <> new_text
