-- Distinct request ids per (ISO week of arrival, team) and how many of them
-- have two or more distinct records in all.
WITH d AS (
    SELECT DISTINCT id_request, moderator, team, request_time, start_time, finish_time, channel, subject, loaded_at
    FROM tickets WHERE id_request IS NOT NULL),
per_id AS (SELECT id_request, COUNT(*) >= 2 AS reopened FROM d GROUP BY id_request),
seen AS (SELECT DISTINCT CAST(date_trunc('week', request_time) AS DATE) AS week_start, team, id_request FROM d)
SELECT week_start, team, COUNT(*) AS requests, COUNT(*) FILTER (WHERE reopened) AS reopened_requests,
       CAST(COUNT(*) FILTER (WHERE reopened) AS DOUBLE) * 100.0::DOUBLE / CAST(COUNT(*) AS DOUBLE) AS reopen_pct
FROM seen JOIN per_id USING (id_request) GROUP BY 1, 2
