-- Requests expected per shift and team, divided by the mean daily output of the shift's moderators.
WITH labels AS (@shift_assignment@),
throughput AS (@shift_throughput@),
output AS (
    SELECT l.shift, AVG(t.avg_req_per_day_as_avg_by_date) AS per_moderator
    FROM throughput t JOIN labels l ON l.moderator = t.moderator GROUP BY l.shift),
daily AS (
    SELECT team, hour(request_time) AS h, COUNT(*) AS n
    FROM tickets
    WHERE (team = 'retail' AND request_time >= DATE '2020-11-15') OR (team = 'wholesale' AND request_time >= DATE '2020-11-22')
    GROUP BY team, hour(request_time), CAST(request_time AS DATE)),
hourly AS (
    SELECT team, h, AVG(n) AS a, MAX(n) AS m FROM daily
    WHERE h IN (SELECT hour(request_time) FROM tickets WHERE team = 'retail' AND request_time IS NOT NULL)
    GROUP BY team, h),
expected AS (
    SELECT s.slot, s.shift, t.team, CAST(ceil(round((SUM(a) + SUM(m)) / 2, 9) / 10) * 10 AS BIGINT) AS n
    FROM (VALUES ('07-14', '7-14', 7), ('15-22', '15-22', 15)) s(slot, shift, first_hour)
    CROSS JOIN (VALUES ('retail'), ('wholesale')) t(team)
    LEFT JOIN hourly ON hourly.team = t.team AND h BETWEEN first_hour AND first_hour + 7
    GROUP BY ALL)
SELECT e.slot AS time_slot, e.team, e.n AS expected_requests, o.per_moderator AS output_per_moderator,
       CAST(ceil(round(e.n / o.per_moderator, 6)) AS BIGINT) AS moderators_needed
FROM expected e LEFT JOIN output o ON o.shift = e.shift
