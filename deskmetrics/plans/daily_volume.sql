-- Requests per (request date, team) paired with pick-ups per (start date, team) on the date alone.
WITH req AS (
    SELECT CAST(request_time AS DATE) AS date, team, COUNT(*) AS num_of_req
    FROM tickets GROUP BY 1, 2),
solved AS (
    SELECT CAST(start_time AS DATE) AS date, team, COUNT(*) AS solved_count
    FROM tickets
    WHERE moderator IS NOT NULL AND team IN ('retail', 'wholesale')
    GROUP BY 1, 2)
SELECT r.date, r.num_of_req, r.team AS department,
       COALESCE(s.solved_count, 0) AS solved_count,
       COALESCE(s.team, r.team) AS team
FROM req r LEFT JOIN solved s ON r.date = s.date
ORDER BY r.date NULLS LAST
