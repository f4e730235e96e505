-- Distinct start hours per day of moderators in both shifts: mean, discrete 75th percentile, max.
WITH labels AS (@shift_assignment@),
daily AS (
    SELECT t.moderator, CAST(t.start_time AS DATE) AS d, COUNT(DISTINCT hour(t.start_time)) AS c
    FROM tickets t JOIN labels l ON l.moderator = t.moderator
    WHERE l.shift = 'in both' GROUP BY 1, 2),
ranked AS (SELECT moderator, c, cume_dist() OVER (PARTITION BY moderator ORDER BY c) AS cd FROM daily)
SELECT moderator, AVG(c) AS avg_count,
       CAST(MIN(c) FILTER (WHERE cd >= 0.75) AS BIGINT) AS qrtl3,
       CAST(MAX(c) AS BIGINT) AS max_count
FROM ranked GROUP BY moderator
