-- Requests per (request date, team as stored) that nobody took or nobody started.
SELECT CAST(request_time AS DATE) AS date, team,
       COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE moderator IS NULL) AS unassigned,
       COUNT(*) FILTER (WHERE start_time IS NULL) AS not_started,
       CAST(COUNT(*) FILTER (WHERE moderator IS NULL) AS DOUBLE) * 100.0::DOUBLE
           / CAST(COUNT(*) AS DOUBLE) AS unassigned_pct
FROM tickets
GROUP BY 1, 2
