-- Requests waiting (arrived, not yet started) at every full hour of November 2020, per team.
WITH grid AS (
    SELECT CAST(UNNEST(generate_series(TIMESTAMP '2020-11-01 00:00:00',
                                       TIMESTAMP '2020-11-30 23:00:00', INTERVAL 1 HOUR)) AS TIMESTAMP) AS at),
teams AS (SELECT UNNEST(['retail', 'wholesale']) AS team),
waiting_rows AS (
    SELECT team, request_time, start_time FROM tickets
    WHERE team IN ('retail', 'wholesale') AND request_time IS NOT NULL)
SELECT g.at, t.team, COUNT(r.team) AS waiting
FROM grid g CROSS JOIN teams t
LEFT JOIN waiting_rows r
  ON r.team = t.team AND r.request_time <= g.at AND (r.start_time IS NULL OR r.start_time > g.at)
GROUP BY 1, 2
