-- Late and slow tickets per moderator beside the shares of colleagues on the same team, day and slot.
WITH r AS (
    SELECT moderator, team, CAST(start_time AS DATE) AS d,
           CASE WHEN hour(start_time) BETWEEN 7 AND 14 THEN 1 WHEN hour(start_time) BETWEEN 15 AND 22 THEN 2 ELSE 3 END AS slot,
           COALESCE(start_time - request_time > INTERVAL 45 MINUTE, false) AS late,
           COALESCE(finish_time - start_time > INTERVAL 5 MINUTE, false) AS slow
    FROM tickets WHERE moderator IS NOT NULL AND start_time IS NOT NULL),
own AS (
    SELECT moderator, team, d, slot, COUNT(*) AS n, COUNT(*) FILTER (WHERE late) AS late, COUNT(*) FILTER (WHERE slow) AS slow
    FROM r GROUP BY ALL),
met AS (
    SELECT a.moderator, a.n, a.late, a.slow, SUM(b.n) AS pn, SUM(b.late) AS pl, SUM(b.slow) AS ps
    FROM own a JOIN own b ON a.team IS NOT DISTINCT FROM b.team AND a.d = b.d AND a.slot = b.slot AND a.moderator <> b.moderator
    GROUP BY a.moderator, a.team, a.d, a.slot, a.n, a.late, a.slow)
SELECT m.moderator,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS compared,
       CAST(COALESCE(SUM(late), 0) AS BIGINT) AS late,
       COALESCE(SUM(CAST(n * pl AS DOUBLE) / pn), 0.0::DOUBLE) AS late_expected,
       CAST(COALESCE(SUM(slow), 0) AS BIGINT) AS slow,
       COALESCE(SUM(CAST(n * ps AS DOUBLE) / pn), 0.0::DOUBLE) AS slow_expected
FROM (SELECT DISTINCT moderator FROM own) m LEFT JOIN met ON met.moderator = m.moderator
GROUP BY m.moderator
