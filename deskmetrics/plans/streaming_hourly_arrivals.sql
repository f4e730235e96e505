-- Arrivals per clock hour and team, leaving out records loaded more than 72 hours after the hour ended.
SELECT team, date_trunc('hour', request_time) AS window_start, COUNT(*) AS arrivals
FROM tickets
WHERE request_time IS NOT NULL AND team IN ('retail', 'wholesale')
  AND loaded_at <= date_trunc('hour', request_time) + INTERVAL 73 HOUR
GROUP BY 1, 2
