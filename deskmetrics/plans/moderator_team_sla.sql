-- Breach shares (0 when none) and median wait and handling per (moderator, team as stored).
WITH t AS (
    SELECT moderator, team,
           epoch_us(start_time) - epoch_us(request_time) AS w,
           epoch_us(finish_time) - epoch_us(start_time) AS h
    FROM tickets WHERE moderator IS NOT NULL)
SELECT moderator, team, COUNT(*) AS tickets,
       CAST(COUNT(*) FILTER (WHERE w > 2700000000) AS DOUBLE) * 100.0::DOUBLE / CAST(COUNT(*) AS DOUBLE) AS wait_breach_pct,
       CAST(COUNT(*) FILTER (WHERE h > 300000000) AS DOUBLE) * 100.0::DOUBLE / CAST(COUNT(*) AS DOUBLE) AS handling_breach_pct,
       quantile_cont(w, 0.5) / 60000000.0::DOUBLE AS med_wait,
       quantile_cont(h, 0.5) / 60000000.0::DOUBLE AS med_handling
FROM t GROUP BY 1, 2
