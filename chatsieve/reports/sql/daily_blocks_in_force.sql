WITH days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS on_date
    FROM block_log
), spans AS (
    SELECT blocked_from::DATE AS first_day, blocked_until::DATE AS last_day FROM ${block_periods}
)
SELECT on_date,
       (SELECT count(*) FROM spans WHERE first_day = on_date) AS started,
       (SELECT count(*) FROM spans WHERE last_day = on_date) AS ended,
       (SELECT count(*) FROM spans WHERE first_day <= on_date AND coalesce(last_day > on_date, true))
           AS in_force
FROM days
