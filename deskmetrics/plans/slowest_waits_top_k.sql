-- The 100 longest-waiting tickets of each team.
WITH t AS (
    SELECT team, id_request, moderator, request_time, start_time,
           epoch_us(start_time) - epoch_us(request_time) AS w
    FROM tickets WHERE team IN ('retail', 'wholesale') AND start_time IS NOT NULL AND request_time IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY w DESC, id_request ASC NULLS LAST,
                                 request_time ASC NULLS LAST, moderator ASC NULLS LAST) AS rnk
    FROM t)
SELECT team, CAST(rnk AS INTEGER) AS rank, id_request, moderator, request_time, start_time,
       w / 60000000.0::DOUBLE AS wait_minutes
FROM ranked WHERE rnk <= 100
