-- The shift forecast from records loaded before each date, against the requests of that date.
WITH q AS (
    SELECT team, CAST(request_time AS DATE) AS d, hour(request_time) AS h, loaded_at,
           CASE WHEN hour(request_time) BETWEEN 7 AND 14 THEN '07-14' WHEN hour(request_time) BETWEEN 15 AND 22 THEN '15-22' ELSE '23-06' END AS slot
    FROM tickets WHERE team IN ('retail', 'wholesale') AND request_time IS NOT NULL),
days AS (
    SELECT s.team, s.since, CAST(g.d AS DATE) AS d
    FROM (VALUES ('retail', DATE '2020-11-15'), ('wholesale', DATE '2020-11-22')) s(team, since),
         generate_series(TIMESTAMP '2020-11-16', TIMESTAMP '2020-11-30', INTERVAL 1 DAY) g(d)
    WHERE g.d > s.since),
daily AS (
    SELECT days.team, days.d AS known_on, q.slot, q.h, q.d, COUNT(*) AS n
    FROM days JOIN q ON q.team = days.team AND q.loaded_at < days.d AND q.d >= days.since
    WHERE EXISTS (SELECT 1 FROM q r WHERE r.team = 'retail' AND r.h = q.h AND r.loaded_at < days.d)
    GROUP BY ALL),
hourly AS (SELECT team, known_on, slot, h, AVG(n) AS a, MAX(n) AS m FROM daily GROUP BY ALL),
expected AS (
    SELECT team, known_on, slot, CAST(ceil(round((SUM(a) + SUM(m)) / 2, 9) / 10) * 10 AS BIGINT) AS expected FROM hourly GROUP BY ALL),
actual AS (SELECT team, d, slot, COUNT(*) AS n FROM q GROUP BY ALL)
SELECT days.team, days.d AS date, s.slot AS time_slot, e.expected,
       COALESCE(a.n, 0) AS actual, e.expected - COALESCE(a.n, 0) AS error
FROM days CROSS JOIN (VALUES ('07-14'), ('15-22'), ('23-06')) s(slot)
LEFT JOIN expected e ON e.team = days.team AND e.known_on = days.d AND e.slot = s.slot
LEFT JOIN actual a ON a.team = days.team AND a.d = days.d AND a.slot = s.slot
