-- Handling-time statistics per moderator, on one row per distinct (moderator, team, shift).
WITH labels AS (@shift_assignment@),
t AS (
    SELECT moderator, epoch_us(finish_time) - epoch_us(start_time) AS h,
           hour(request_time) BETWEEN 7 AND 22 AS wh
    FROM tickets WHERE moderator IS NOT NULL),
stats AS (
    SELECT moderator, COUNT(*) AS tot, COUNT(*) FILTER (WHERE h > 300000000) AS b,
           CAST(SUM(h) AS DOUBLE) / CAST(COUNT(h) AS DOUBLE) / 60000000.0::DOUBLE AS avg_all,
           quantile_cont(h, 0.5) / 60000000.0::DOUBLE AS med_all,
           MAX(h) / 60000000.0::DOUBLE AS max_all,
           CAST(SUM(h) FILTER (WHERE wh) AS DOUBLE) / CAST(COUNT(h) FILTER (WHERE wh) AS DOUBLE) / 60000000.0::DOUBLE AS avg_wh,
           quantile_cont(h, 0.5) FILTER (WHERE wh) / 60000000.0::DOUBLE AS med_wh,
           MAX(h) FILTER (WHERE wh) / 60000000.0::DOUBLE AS max_wh
    FROM t GROUP BY moderator),
keys AS (
    SELECT DISTINCT t.moderator, t.team, COALESCE(l.shift, 'Not found') AS shift
    FROM tickets t LEFT JOIN labels l ON l.moderator = t.moderator)
SELECT k.moderator, s.tot AS tot_num_solv,
       CASE WHEN s.b > 0 THEN CAST(s.b AS DOUBLE) / CAST(s.tot AS DOUBLE) * 100 END AS handling_breach_pct,
       s.avg_all AS avg_time_solv, s.med_all AS med_time_solv, s.max_all AS max_time_solv,
       s.avg_wh AS avg_time_solv_wh, s.med_wh AS med_time_solv_wh, s.max_wh AS max_time_solv_wh,
       k.team, k.shift
FROM keys k LEFT JOIN stats s ON s.moderator = k.moderator
