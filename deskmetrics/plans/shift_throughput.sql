-- Daily and hourly output of single-shift moderators over the (date, hour) cells with tickets in their window.
WITH labels AS (@shift_assignment@),
cells AS (
    SELECT t.moderator, CAST(t.start_time AS DATE) AS d, hour(t.start_time) AS h, COUNT(*) AS n
    FROM tickets t JOIN labels l ON l.moderator = t.moderator
    WHERE (l.shift = '7-14' AND hour(t.start_time) BETWEEN 7 AND 14)
       OR (l.shift = '15-22' AND hour(t.start_time) BETWEEN 15 AND 22)
    GROUP BY 1, 2, 3),
per_day AS (
    SELECT moderator, AVG(tot) AS a
    FROM (SELECT moderator, d, SUM(n) AS tot FROM cells GROUP BY 1, 2) GROUP BY 1),
per_hour AS (
    SELECT moderator, SUM(r) AS s, AVG(r) AS a
    FROM (SELECT moderator, h, ROUND(AVG(n), 0) AS r FROM cells GROUP BY 1, 2) GROUP BY 1)
SELECT pd.moderator,
       pd.a AS avg_req_per_day_as_avg_by_date,
       CAST(ph.s AS DOUBLE) AS tot_per_day_as_sum_per_hour,
       ph.a AS avg_per_hour
FROM per_day pd JOIN per_hour ph ON ph.moderator = pd.moderator
