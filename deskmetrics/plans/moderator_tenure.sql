-- Moderators whose last working date (unknown if any start time is missing) is before 2020-11-22.
SELECT moderator, start_date, last_date FROM (
    SELECT moderator, MIN(CAST(start_time AS DATE)) AS start_date,
           CASE WHEN COUNT(*) FILTER (WHERE start_time IS NULL) = 0 THEN MAX(CAST(start_time AS DATE)) END AS last_date
    FROM tickets GROUP BY moderator)
WHERE last_date < DATE '2020-11-22'
