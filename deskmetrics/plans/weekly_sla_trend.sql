-- Pick-ups, staffing and breach shares per (ISO week of pick-up, team), with
-- the change in each share since the team's previous week.
WITH t AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, team, moderator,
           epoch_us(start_time) - epoch_us(request_time) AS w,
           epoch_us(finish_time) - epoch_us(start_time) AS h
    FROM tickets WHERE start_time IS NOT NULL),
g AS (
    SELECT week_start, team, COUNT(*) AS started, COUNT(DISTINCT moderator) AS moderators,
           COUNT(*) FILTER (WHERE w > 2700000000) AS wb,
           COUNT(*) FILTER (WHERE h > 300000000) AS hb
    FROM t GROUP BY 1, 2),
s AS (
    SELECT week_start, team, started, moderators,
           CASE WHEN moderators > 0 THEN CAST(started AS DOUBLE) / CAST(moderators AS DOUBLE) END AS tickets_per_moderator,
           CAST(wb AS DOUBLE) * 100.0::DOUBLE / CAST(started AS DOUBLE) AS wait_breach_pct,
           CAST(hb AS DOUBLE) * 100.0::DOUBLE / CAST(started AS DOUBLE) AS handling_breach_pct
    FROM g)
SELECT *,
       wait_breach_pct - LAG(wait_breach_pct) OVER (PARTITION BY team ORDER BY week_start) AS wait_breach_pct_change,
       handling_breach_pct - LAG(handling_breach_pct) OVER (PARTITION BY team ORDER BY week_start) AS handling_breach_pct_change
FROM s
