-- Requests per (request date, team) against tickets of that team finished on that date.
WITH req AS (
    SELECT CAST(request_time AS DATE) AS date, team, COUNT(*) AS num_of_req
    FROM tickets GROUP BY 1, 2),
finished AS (
    SELECT CAST(finish_time AS DATE) AS date, team, COUNT(*) AS n
    FROM tickets
    WHERE moderator IS NOT NULL AND team IN ('retail', 'wholesale') AND finish_time IS NOT NULL
    GROUP BY 1, 2)
SELECT r.date, r.team AS department, r.num_of_req, COALESCE(f.n, 0) AS finished_count
FROM req r LEFT JOIN finished f ON r.date = f.date AND r.team = f.team
