-- Requests per (request date, team) against pick-ups of the same team on that date.
WITH req AS (
    SELECT CAST(request_time AS DATE) AS date, team, COUNT(*) AS num_of_req
    FROM tickets GROUP BY 1, 2),
solved AS (
    SELECT CAST(start_time AS DATE) AS date, team, COUNT(*) AS n
    FROM tickets
    WHERE moderator IS NOT NULL AND team IN ('retail', 'wholesale')
    GROUP BY 1, 2)
SELECT r.date, r.team AS department, r.num_of_req, COALESCE(s.n, 0) AS solved_count
FROM req r LEFT JOIN solved s ON r.date = s.date AND r.team = s.team
