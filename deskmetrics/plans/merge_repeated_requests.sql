-- One record per non-NULL request id, merged over its distinct records.
WITH d AS (
    SELECT DISTINCT id_request, moderator, team, request_time, start_time, finish_time, channel, subject, loaded_at
    FROM tickets WHERE id_request IS NOT NULL)
SELECT id_request, COUNT(*) AS records,
       MIN(request_time) AS first_request_time, MIN(start_time) AS first_start_time,
       MAX(finish_time) AS last_finish_time,
       list_sort(COALESCE(list_distinct(list(moderator)), [])) AS moderators,
       list_sort(COALESCE(list_distinct(list(team)), [])) AS teams
FROM d GROUP BY id_request
