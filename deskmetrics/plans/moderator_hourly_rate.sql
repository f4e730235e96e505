-- Daily tickets per (moderator, working start hour), averaged over the dates present and rounded half up.
WITH per_day AS (
    SELECT moderator, hour(start_time) AS hour_of_start, CAST(start_time AS DATE) AS d, COUNT(*) AS n
    FROM tickets WHERE hour(start_time) BETWEEN 7 AND 22 GROUP BY 1, 2, 3)
SELECT moderator, CAST(hour_of_start AS BIGINT) AS hour_of_start,
       CAST(ROUND(AVG(n), 0) AS DOUBLE) AS avg_num_of_made_req
FROM per_day GROUP BY 1, 2
