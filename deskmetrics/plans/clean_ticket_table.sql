-- Distinct tickets with repaired team names whose steps follow each other in time.
WITH named AS (
    SELECT *, lower(regexp_replace(team, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')) AS plain FROM tickets),
repaired AS (
    SELECT DISTINCT id_request, moderator,
           CASE WHEN plain = 'retail' THEN 'retail' WHEN plain IN ('wholesale', 'гурт') THEN 'wholesale' ELSE team END AS team,
           request_time, start_time, finish_time, channel, subject, loaded_at
    FROM named)
SELECT * FROM repaired
WHERE NOT (coalesce(start_time < request_time, false) OR coalesce(finish_time < start_time, false)
           OR coalesce(finish_time < request_time, false))
