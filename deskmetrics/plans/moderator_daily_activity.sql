-- Per moderator and working day: tickets, first and last pick-up, distinct hours, median handling.
WITH t AS (
    SELECT moderator, CAST(start_time AS DATE) AS date, start_time,
           epoch_us(finish_time) - epoch_us(start_time) AS h
    FROM tickets WHERE moderator IS NOT NULL AND start_time IS NOT NULL)
SELECT moderator, date, COUNT(*) AS tickets, MIN(start_time) AS first_start, MAX(start_time) AS last_start,
       COUNT(DISTINCT hour(start_time)) AS distinct_hours,
       quantile_cont(h, 0.5) / 60000000.0::DOUBLE AS med_handling
FROM t GROUP BY 1, 2
