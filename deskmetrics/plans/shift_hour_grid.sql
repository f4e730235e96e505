-- Eight window-hour rows per (single-shift moderator, start date); moderator NULL and 0 where idle.
WITH labels AS (@shift_assignment@),
single AS (
    SELECT moderator, shift, CASE shift WHEN '7-14' THEN 7 ELSE 15 END AS lo
    FROM labels WHERE shift IN ('7-14', '15-22')),
days AS (
    SELECT DISTINCT t.moderator, s.shift, s.lo, CAST(t.start_time AS DATE) AS work_date
    FROM tickets t JOIN single s ON s.moderator = t.moderator),
grid AS (SELECT d.*, d.lo + k.range AS hour_of_start FROM days d CROSS JOIN range(0, 8) k),
counts AS (
    SELECT moderator, CAST(start_time AS DATE) AS work_date, hour(start_time) AS hour_of_start, COUNT(*) AS n
    FROM tickets WHERE moderator IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.shift, CAST(g.hour_of_start AS BIGINT) AS hour_of_start, g.work_date,
       c.moderator, COALESCE(c.n, 0) AS num_of_made_req
FROM grid g
LEFT JOIN counts c
  ON c.moderator = g.moderator AND c.work_date = g.work_date AND c.hour_of_start = g.hour_of_start
