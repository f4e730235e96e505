-- Pick-ups and limit breaches per (pick-up date, team).
SELECT CAST(start_time AS DATE) AS date, team, COUNT(*) AS started,
       COUNT(*) FILTER (WHERE epoch_us(start_time) - epoch_us(request_time) > 2700000000) AS wait_breaches,
       COUNT(*) FILTER (WHERE epoch_us(finish_time) - epoch_us(start_time) > 300000000) AS handling_breaches
FROM tickets
WHERE start_time IS NOT NULL AND team IN ('retail', 'wholesale')
GROUP BY 1, 2
