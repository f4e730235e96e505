-- Single-shift throughput over every worked date and every window hour, idle hours counting 0.
WITH labels AS (@shift_assignment@),
single AS (
    SELECT moderator, CASE shift WHEN '7-14' THEN 7 ELSE 15 END AS lo
    FROM labels WHERE shift IN ('7-14', '15-22')),
worked AS (
    SELECT DISTINCT t.moderator, CAST(t.start_time AS DATE) AS d
    FROM tickets t JOIN single s ON s.moderator = t.moderator WHERE t.start_time IS NOT NULL),
grid AS (
    SELECT w.moderator, w.d, s.lo + k.range AS h
    FROM worked w JOIN single s ON s.moderator = w.moderator CROSS JOIN range(0, 8) k),
counts AS (
    SELECT moderator, CAST(start_time AS DATE) AS d, hour(start_time) AS h, COUNT(*) AS n
    FROM tickets WHERE moderator IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2, 3),
cells AS (
    SELECT g.moderator, g.d, g.h, COALESCE(c.n, 0) AS n
    FROM grid g LEFT JOIN counts c ON c.moderator = g.moderator AND c.d = g.d AND c.h = g.h),
per_day AS (
    SELECT moderator, AVG(tot) AS a
    FROM (SELECT moderator, d, SUM(n) AS tot FROM cells GROUP BY 1, 2) GROUP BY 1),
per_hour AS (
    SELECT moderator, SUM(r) AS s
    FROM (SELECT moderator, h, ROUND(AVG(n), 0) AS r FROM cells GROUP BY 1, 2) GROUP BY 1)
SELECT pd.moderator,
       pd.a AS avg_req_per_day_as_avg_by_date,
       CAST(ph.s AS DOUBLE) AS tot_per_day_as_sum_per_hour,
       CAST(ph.s AS DOUBLE) / 8.0::DOUBLE AS avg_per_hour
FROM per_day pd JOIN per_hour ph ON ph.moderator = pd.moderator
