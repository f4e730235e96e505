-- Mean requests per ISO weekday and hour over each team's first-to-last request date.
WITH base AS (
    SELECT team, CAST(request_time AS DATE) AS d,
           CAST(isodow(request_time) AS INTEGER) AS weekday,
           CAST(hour(request_time) AS INTEGER) AS hour
    FROM tickets
    WHERE team IN ('retail', 'wholesale') AND request_time IS NOT NULL),
span AS (SELECT team, MIN(d) AS first_d, MAX(d) AS last_d FROM base GROUP BY team),
calendar AS (
    SELECT team, CAST(UNNEST(generate_series(first_d::TIMESTAMP, last_d::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS d
    FROM span),
day_counts AS (
    SELECT team, CAST(isodow(d) AS INTEGER) AS weekday, COUNT(*) AS days
    FROM calendar GROUP BY 1, 2),
cells AS (
    SELECT s.team, CAST(w.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour
    FROM span s CROSS JOIN range(1, 8) w CROSS JOIN range(0, 24) h),
totals AS (SELECT team, weekday, hour, COUNT(*) AS total_requests FROM base GROUP BY 1, 2, 3)
SELECT c.team, c.weekday, c.hour,
       COALESCE(t.total_requests, 0) AS total_requests,
       COALESCE(dc.days, 0) AS days,
       CASE WHEN COALESCE(dc.days, 0) > 0
            THEN CAST(COALESCE(t.total_requests, 0) AS DOUBLE) / CAST(dc.days AS DOUBLE) END AS avg_requests
FROM cells c
LEFT JOIN totals t ON t.team = c.team AND t.weekday = c.weekday AND t.hour = c.hour
LEFT JOIN day_counts dc ON dc.team = c.team AND dc.weekday = c.weekday
