-- Hour x moderator grid of typical hourly output over active hours and non-NULL moderators, 0 where idle.
WITH rate AS (@moderator_hourly_rate@),
r AS (SELECT * FROM rate WHERE moderator IS NOT NULL),
hours AS (SELECT DISTINCT hour_of_start FROM r),
mods AS (SELECT DISTINCT moderator FROM r)
SELECT h.hour_of_start, m.moderator, COALESCE(r.avg_num_of_made_req, 0.0::DOUBLE) AS avg_num_of_made_req
FROM hours h CROSS JOIN mods m
LEFT JOIN r ON r.hour_of_start = h.hour_of_start AND r.moderator = m.moderator
