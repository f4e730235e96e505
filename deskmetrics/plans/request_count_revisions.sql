-- Requests per day and team as known at the end of each day of loading.
WITH n AS (
    SELECT CAST(request_time AS DATE) AS date, team, CAST(loaded_at AS DATE) AS load_date, COUNT(*) AS new_requests
    FROM tickets WHERE request_time IS NOT NULL GROUP BY ALL)
SELECT *, CAST(SUM(new_requests) OVER (PARTITION BY date, team ORDER BY load_date) AS BIGINT) AS known_requests,
       CAST(SUM(new_requests) OVER (PARTITION BY date, team ORDER BY load_date) AS DOUBLE)
           / SUM(new_requests) OVER (PARTITION BY date, team) AS known_share
FROM n
