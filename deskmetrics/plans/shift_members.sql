-- Members of each shift window: active in a >= 1 of its H staffed hours with H - a <= 5.
WITH act AS (
    SELECT moderator, hour(start_time) AS h,
           CASE WHEN hour(start_time) BETWEEN 7 AND 14 THEN '7-14' ELSE '15-22' END AS shift_window
    FROM tickets
    WHERE moderator IS NOT NULL AND hour(start_time) BETWEEN 7 AND 22),
worked AS (SELECT shift_window, moderator, COUNT(DISTINCT h) AS a FROM act GROUP BY 1, 2),
staffed AS (SELECT shift_window, COUNT(DISTINCT h) AS hh FROM act GROUP BY 1)
SELECT w.shift_window, w.moderator
FROM worked w JOIN staffed s ON s.shift_window = w.shift_window
WHERE w.a >= 1 AND s.hh - w.a <= 5
