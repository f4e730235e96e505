-- Shift labels inferred separately within each Monday-based week of start_time.
WITH s AS (
    SELECT moderator, start_time, CAST(date_trunc('week', start_time) AS DATE) AS week_start
    FROM tickets WHERE moderator IS NOT NULL AND start_time IS NOT NULL),
act AS (
    SELECT week_start, moderator, hour(start_time) AS h,
           CASE WHEN hour(start_time) BETWEEN 7 AND 14 THEN '7-14' ELSE '15-22' END AS w
    FROM s WHERE hour(start_time) BETWEEN 7 AND 22),
worked AS (SELECT week_start, w, moderator, COUNT(DISTINCT h) AS a FROM act GROUP BY 1, 2, 3),
staffed AS (SELECT week_start, w, COUNT(DISTINCT h) AS hh FROM act GROUP BY 1, 2),
members AS (
    SELECT wk.week_start, wk.w, wk.moderator
    FROM worked wk JOIN staffed st ON st.week_start = wk.week_start AND st.w = wk.w
    WHERE wk.a >= 1 AND st.hh - wk.a <= 5),
wm AS (SELECT DISTINCT week_start, moderator FROM s)
SELECT wm.week_start, wm.moderator,
       CASE WHEN e.moderator IS NOT NULL AND l.moderator IS NOT NULL THEN 'in both'
            WHEN e.moderator IS NOT NULL THEN '7-14'
            WHEN l.moderator IS NOT NULL THEN '15-22'
            ELSE 'Not found' END AS shift
FROM wm
LEFT JOIN members e ON e.week_start = wm.week_start AND e.moderator = wm.moderator AND e.w = '7-14'
LEFT JOIN members l ON l.week_start = wm.week_start AND l.moderator = wm.moderator AND l.w = '15-22'
