-- Breach shares of both limits by pick-up hour and team.
WITH t AS (
    SELECT team, CAST(hour(start_time) AS INTEGER) AS hour,
           epoch_us(start_time) - epoch_us(request_time) AS w,
           epoch_us(finish_time) - epoch_us(start_time) AS h
    FROM tickets WHERE start_time IS NOT NULL AND team IN ('retail', 'wholesale'))
SELECT team, hour, COUNT(*) AS started,
       CAST(COUNT(*) FILTER (WHERE w > 2700000000) AS DOUBLE) * 100.0::DOUBLE / CAST(COUNT(*) AS DOUBLE) AS wait_breach_pct,
       CAST(COUNT(*) FILTER (WHERE h > 300000000) AS DOUBLE) * 100.0::DOUBLE / CAST(COUNT(*) AS DOUBLE) AS handling_breach_pct
FROM t GROUP BY 1, 2
