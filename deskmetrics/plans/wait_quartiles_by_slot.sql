-- Exact wait quartiles per team and arrival slot.
WITH t AS (
    SELECT team,
           CASE WHEN hour(request_time) BETWEEN 7 AND 14 THEN '07-14'
                WHEN hour(request_time) BETWEEN 15 AND 22 THEN '15-22'
                ELSE '23-06' END AS time_slot,
           epoch_us(start_time) - epoch_us(request_time) AS w
    FROM tickets WHERE team IN ('retail', 'wholesale'))
SELECT team, time_slot, COUNT(*) AS n,
       quantile_cont(w, 0.25) / 60000000.0::DOUBLE AS q1,
       quantile_cont(w, 0.5) / 60000000.0::DOUBLE AS median,
       quantile_cont(w, 0.75) / 60000000.0::DOUBLE AS q3,
       MAX(w) / 60000000.0::DOUBLE AS max_wait
FROM t WHERE w IS NOT NULL GROUP BY 1, 2
