-- Work sessions per moderator: consecutive pick-ups less than 30 minutes apart.
WITH s AS (SELECT moderator, start_time FROM tickets WHERE moderator IS NOT NULL AND start_time IS NOT NULL),
flagged AS (
    SELECT moderator, start_time,
           CASE WHEN lag(start_time) OVER w IS NULL
                  OR epoch_us(start_time) - epoch_us(lag(start_time) OVER w) >= 1800000000 THEN 1 ELSE 0 END AS new_session
    FROM s WINDOW w AS (PARTITION BY moderator ORDER BY start_time)),
numbered AS (
    SELECT *, SUM(new_session) OVER (PARTITION BY moderator ORDER BY start_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged)
SELECT moderator, MIN(start_time) AS session_start, MAX(start_time) AS session_last, COUNT(*) AS tickets,
       (epoch_us(MAX(start_time)) - epoch_us(MIN(start_time))) / 60000000.0::DOUBLE AS span_minutes
FROM numbered GROUP BY moderator, sid
