WITH updates AS (
    SELECT 'block_log' AS log_name, seq, ts, block_key AS key, reason AS value,
           NOT regexp_full_match(block_key, '[^:]+:[^:]+') AS bad_key, false AS odd_flag
    FROM block_log
    UNION
    SELECT 'word_log', seq, ts, word, flag, word = '', flag NOT IN ('yes', 'no') FROM word_log
), checked AS (
    SELECT log_name, seq,
           if(key IS NULL, ['null_key'],
              [if(bad_key, 'bad_key', NULL), if(odd_flag, 'odd_flag', NULL),
               if(value IS NOT DISTINCT FROM lag(value) OVER by_key, 'no_change', NULL),
               if(ts < lag(ts) OVER by_key, 'time_reversed', NULL)]) AS problems
    FROM updates
    WINDOW by_key AS (PARTITION BY log_name, key ORDER BY seq)
)
SELECT * FROM (SELECT log_name, seq, unnest(problems) AS problem FROM checked) WHERE problem IS NOT NULL
