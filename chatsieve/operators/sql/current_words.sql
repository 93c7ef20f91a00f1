WITH latest AS (
    SELECT word, flag, seq, flag = 'yes' AS active
    FROM word_log
    WHERE word IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY seq DESC) = 1 AND flag IS NOT NULL
)
SELECT *, if(active, row_number() OVER (PARTITION BY active ORDER BY encode(word)), NULL)::INT
          AS mask_order
FROM latest
