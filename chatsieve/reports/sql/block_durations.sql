-- All lengths of the blocks that began in each week, of which quantiles are estimated.
SELECT date_trunc('week', blocked_from)::DATE AS week_start, count(blocked_until) AS lifted,
       count(*) - lifted AS still_open,
       list((epoch_us(blocked_until) - epoch_us(blocked_from)) / 1e6)
           FILTER (blocked_until IS NOT NULL) AS seconds
FROM ${block_periods}
GROUP BY week_start
