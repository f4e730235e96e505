-- The hourly profile for hours 0-23, each series averaged over every date of its own
-- first-to-last event span, quiet days counting as zero.
WITH t AS (SELECT team, request_time, start_time FROM tickets WHERE team IN ('retail', 'wholesale')),
ev AS (
    SELECT team, 'req' AS kind, request_time AS ts FROM t WHERE request_time IS NOT NULL
    UNION ALL
    SELECT team, 'start' AS kind, start_time AS ts FROM t WHERE start_time IS NOT NULL),
daily AS (
    SELECT team, kind, CAST(ts AS DATE) AS d, hour(ts) AS h,
           CAST(ts AS DATE) >= CASE WHEN team = 'retail' THEN DATE '2020-11-15' ELSE DATE '2020-11-22' END AS rep,
           COUNT(*) AS n
    FROM ev GROUP BY 1, 2, 3, 4, 5),
span AS (
    SELECT team, kind,
           date_diff('day', MIN(d), MAX(d)) + 1 AS days,
           date_diff('day', MIN(d) FILTER (WHERE rep), MAX(d) FILTER (WHERE rep)) + 1 AS rep_days
    FROM daily GROUP BY 1, 2),
series AS (SELECT * FROM (VALUES ('retail', 'req'), ('retail', 'start'), ('wholesale', 'req'), ('wholesale', 'start')) s(team, kind)),
cell AS (
    SELECT s.team, s.kind, hr.range AS h,
           COALESCE(SUM(dl.n), 0) AS total,
           COALESCE(MAX(dl.n), 0) AS peak,
           SUM(dl.n) FILTER (WHERE dl.rep) AS rep_total,
           COALESCE(MAX(dl.n) FILTER (WHERE dl.rep), 0) AS rep_peak
    FROM series s CROSS JOIN range(0, 24) hr
    LEFT JOIN daily dl ON dl.team = s.team AND dl.kind = s.kind AND dl.h = hr.range
    GROUP BY 1, 2, 3),
stat AS (
    SELECT c.*,
           COALESCE(CAST(c.total AS DOUBLE) / CAST(sp.days AS DOUBLE), 0.0::DOUBLE) AS mean,
           COALESCE(CAST(c.rep_total AS DOUBLE) / CAST(sp.rep_days AS DOUBLE), 0.0::DOUBLE) AS rep_mean
    FROM cell c LEFT JOIN span sp ON sp.team = c.team AND sp.kind = c.kind)
SELECT CAST(h AS BIGINT) AS hour_of_request,
       CAST(MAX(total) FILTER (WHERE team = 'retail' AND kind = 'req') AS BIGINT) AS total_num_of_req_retail,
       MAX(mean) FILTER (WHERE team = 'retail' AND kind = 'req') AS avg_num_of_req_retail,
       CAST(MAX(peak) FILTER (WHERE team = 'retail' AND kind = 'req') AS BIGINT) AS max_num_of_req_retail,
       CAST(MAX(total) FILTER (WHERE team = 'retail' AND kind = 'start') AS BIGINT) AS total_num_of_start_retail,
       MAX(mean) FILTER (WHERE team = 'retail' AND kind = 'start') AS avg_num_of_start_retail,
       CAST(MAX(peak) FILTER (WHERE team = 'retail' AND kind = 'start') AS BIGINT) AS max_num_of_start_retail,
       CAST(MAX(total) FILTER (WHERE team = 'wholesale' AND kind = 'req') AS BIGINT) AS total_num_of_req_wholesale,
       MAX(mean) FILTER (WHERE team = 'wholesale' AND kind = 'req') AS avg_num_of_req_wholesale,
       CAST(MAX(peak) FILTER (WHERE team = 'wholesale' AND kind = 'req') AS BIGINT) AS max_num_of_req_wholesale,
       CAST(MAX(total) FILTER (WHERE team = 'wholesale' AND kind = 'start') AS BIGINT) AS total_num_of_start_wholesale,
       MAX(mean) FILTER (WHERE team = 'wholesale' AND kind = 'start') AS avg_num_of_start_wholesale,
       CAST(MAX(peak) FILTER (WHERE team = 'wholesale' AND kind = 'start') AS BIGINT) AS max_num_of_start_wholesale,
       MAX(rep_mean) FILTER (WHERE team = 'retail' AND kind = 'req') AS avg_req_ret_rep,
       CAST(MAX(rep_peak) FILTER (WHERE team = 'retail' AND kind = 'req') AS BIGINT) AS max_req_ret_rep,
       MAX(rep_mean) FILTER (WHERE team = 'retail' AND kind = 'start') AS avg_start_ret_rep,
       MAX(rep_mean) FILTER (WHERE team = 'wholesale' AND kind = 'req') AS avg_req_ws_rep,
       CAST(MAX(rep_peak) FILTER (WHERE team = 'wholesale' AND kind = 'req') AS BIGINT) AS max_req_ws_rep,
       MAX(rep_mean) FILTER (WHERE team = 'wholesale' AND kind = 'start') AS avg_start_ws_rep
FROM stat GROUP BY h ORDER BY h
