-- Each team's k-th request paired with its k-th pick-up, beside the actual waits.
WITH r AS (
    SELECT team, request_time, start_time,
           row_number() OVER (PARTITION BY team ORDER BY request_time) AS by_arrival,
           row_number() OVER (PARTITION BY team ORDER BY start_time) AS by_pickup
    FROM tickets
    WHERE team IN ('retail', 'wholesale') AND request_time IS NOT NULL AND start_time IS NOT NULL),
w AS (
    SELECT a.team, CAST(a.request_time AS DATE) AS date,
           date_diff('microsecond', a.request_time, a.start_time) AS actual,
           date_diff('microsecond', a.request_time, b.start_time) AS in_order
    FROM r a JOIN r b ON a.team = b.team AND a.by_arrival = b.by_pickup)
SELECT team, date, COUNT(*) AS tickets,
       COUNT(*) FILTER (WHERE actual > 2700000000) AS breaches,
       COUNT(*) FILTER (WHERE in_order > 2700000000) AS breaches_in_order,
       MAX(actual) / 60000000.0::DOUBLE AS longest_wait,
       MAX(in_order) / 60000000.0::DOUBLE AS longest_wait_in_order
FROM w GROUP BY team, date
