-- Wait-time statistics and quartiles per moderator, on one row per distinct (moderator, team, shift).
WITH labels AS (@shift_assignment@),
t AS (
    SELECT moderator, epoch_us(start_time) - epoch_us(request_time) AS w,
           hour(request_time) BETWEEN 7 AND 22 AS wh,
           CAST(start_time AS DATE) >= DATE '2020-11-22' AS rep
    FROM tickets WHERE moderator IS NOT NULL),
stats AS (
    SELECT moderator, COUNT(*) AS tot, COUNT(*) FILTER (WHERE w > 2700000000) AS b,
           CAST(SUM(w) AS DOUBLE) / CAST(COUNT(w) AS DOUBLE) / 60000000.0::DOUBLE AS avg_all,
           quantile_cont(w, 0.25) / 60000000.0::DOUBLE AS q1_all,
           quantile_cont(w, 0.5) / 60000000.0::DOUBLE AS med_all,
           quantile_cont(w, 0.75) / 60000000.0::DOUBLE AS q3_all,
           MAX(w) / 60000000.0::DOUBLE AS max_all,
           CAST(SUM(w) FILTER (WHERE wh) AS DOUBLE) / CAST(COUNT(w) FILTER (WHERE wh) AS DOUBLE) / 60000000.0::DOUBLE AS avg_wh,
           quantile_cont(w, 0.5) FILTER (WHERE wh) / 60000000.0::DOUBLE AS med_wh,
           MAX(w) FILTER (WHERE wh) / 60000000.0::DOUBLE AS max_wh,
           CAST(SUM(w) FILTER (WHERE rep) AS DOUBLE) / CAST(COUNT(w) FILTER (WHERE rep) AS DOUBLE) / 60000000.0::DOUBLE AS avg_rep,
           quantile_cont(w, 0.5) FILTER (WHERE rep) / 60000000.0::DOUBLE AS med_rep,
           MAX(w) FILTER (WHERE rep) / 60000000.0::DOUBLE AS max_rep
    FROM t GROUP BY moderator),
keys AS (
    SELECT DISTINCT t.moderator, t.team, COALESCE(l.shift, 'Not found') AS shift
    FROM tickets t LEFT JOIN labels l ON l.moderator = t.moderator)
SELECT k.moderator, s.tot AS tot_num_start,
       CASE WHEN s.b > 0 THEN CAST(s.b AS DOUBLE) / CAST(s.tot AS DOUBLE) * 100 END AS wait_breach_pct,
       s.avg_all AS avg_time_start, s.q1_all AS quart1_time_start, s.med_all AS med_time_start,
       s.q3_all AS quart3_time_start, s.max_all AS max_time_start,
       s.avg_wh AS avg_time_start_wh, s.med_wh AS med_time_start_wh, s.max_wh AS max_time_start_wh,
       s.avg_rep AS avg_time_start_rep, s.med_rep AS med_time_start_rep, s.max_rep AS max_time_start_rep,
       k.team, k.shift
FROM keys k LEFT JOIN stats s ON s.moderator = k.moderator
