WITH states AS (
    SELECT word, ts,
           arg_max_null(flag, seq) OVER (PARTITION BY word ORDER BY ts) IS NOT DISTINCT FROM 'yes'
               AS active
    FROM word_log
    WHERE word <> ''
), switches AS (
    SELECT * FROM (SELECT DISTINCT * FROM states)
    QUALIFY active <> lag(active, 1, false) OVER (PARTITION BY word ORDER BY ts)
)
SELECT word, ts AS active_from, lead(ts) OVER (PARTITION BY word ORDER BY ts) AS active_until
FROM switches
QUALIFY active
