-- Requests arriving per active moderator in each working (date, hour).
WITH req AS (
    SELECT CAST(request_time AS DATE) AS date, CAST(hour(request_time) AS INTEGER) AS hour, COUNT(*) AS requests
    FROM tickets WHERE hour(request_time) BETWEEN 7 AND 22 GROUP BY 1, 2),
act AS (
    SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour,
           COUNT(DISTINCT moderator) AS active_moderators
    FROM tickets WHERE moderator IS NOT NULL AND hour(start_time) BETWEEN 7 AND 22 GROUP BY 1, 2)
SELECT COALESCE(r.date, a.date) AS date, COALESCE(r.hour, a.hour) AS hour,
       COALESCE(r.requests, 0) AS requests,
       COALESCE(a.active_moderators, 0) AS active_moderators,
       CASE WHEN COALESCE(a.active_moderators, 0) > 0
            THEN CAST(COALESCE(r.requests, 0) AS DOUBLE) / CAST(a.active_moderators AS DOUBLE) END AS requests_per_moderator
FROM req r FULL OUTER JOIN act a ON r.date = a.date AND r.hour = a.hour
