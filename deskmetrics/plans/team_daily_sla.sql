-- Pick-ups, breaches of both limits and median wait per (pick-up date, team).
WITH t AS (
    SELECT CAST(start_time AS DATE) AS date, team,
           epoch_us(start_time) - epoch_us(request_time) AS w,
           epoch_us(finish_time) - epoch_us(start_time) AS h
    FROM tickets WHERE start_time IS NOT NULL AND team IN ('retail', 'wholesale'))
SELECT date, team, COUNT(*) AS started,
       COUNT(*) FILTER (WHERE w > 2700000000) AS wait_breaches,
       COUNT(*) FILTER (WHERE h > 300000000) AS handling_breaches,
       CAST(COUNT(*) FILTER (WHERE w > 2700000000) AS DOUBLE) * 100.0::DOUBLE / CAST(COUNT(*) AS DOUBLE) AS wait_breach_pct,
       CAST(COUNT(*) FILTER (WHERE h > 300000000) AS DOUBLE) * 100.0::DOUBLE / CAST(COUNT(*) AS DOUBLE) AS handling_breach_pct,
       quantile_cont(w, 0.5) / 60000000.0::DOUBLE AS med_wait
FROM t GROUP BY 1, 2
