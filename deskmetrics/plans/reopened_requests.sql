-- Request ids with two or more distinct records, their request-time span and moderators.
WITH d AS (
    SELECT DISTINCT id_request, moderator, team, request_time, start_time, finish_time, channel, subject, loaded_at
    FROM tickets WHERE id_request IS NOT NULL)
SELECT id_request, COUNT(*) AS distinct_records, MIN(request_time) AS first_request_time,
       MAX(request_time) AS last_request_time, COUNT(DISTINCT moderator) AS moderators
FROM d GROUP BY id_request HAVING COUNT(*) >= 2
