-- Pick-ups per moderator and clock hour.
SELECT moderator, date_trunc('hour', start_time) AS window_start, COUNT(*) AS started
FROM tickets WHERE moderator IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1, 2
