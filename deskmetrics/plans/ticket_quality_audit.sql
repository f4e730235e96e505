-- Rows showing each kind of defect and their share of all rows.
WITH copies AS (
    SELECT COUNT(*) AS c FROM tickets
    GROUP BY id_request, moderator, team, request_time, start_time, finish_time, channel, subject, loaded_at),
ids AS (SELECT COUNT(*) AS c FROM tickets WHERE id_request IS NOT NULL GROUP BY id_request),
totals AS (SELECT COUNT(*) AS total FROM tickets),
counts AS (
    SELECT 'exact_copy' AS issue, COALESCE(SUM(c - 1), 0) AS n FROM copies
    UNION ALL SELECT 'repeated_id', COALESCE(SUM(c) FILTER (WHERE c >= 2), 0) FROM ids
    UNION ALL SELECT 'null_moderator', COUNT(*) FILTER (WHERE moderator IS NULL) FROM tickets
    UNION ALL SELECT 'null_request_time', COUNT(*) FILTER (WHERE request_time IS NULL) FROM tickets
    UNION ALL SELECT 'null_start_time', COUNT(*) FILTER (WHERE start_time IS NULL) FROM tickets
    UNION ALL SELECT 'null_finish_time', COUNT(*) FILTER (WHERE finish_time IS NULL) FROM tickets
    UNION ALL SELECT 'unknown_team', COUNT(*) FILTER (WHERE team IS NULL OR team NOT IN ('retail', 'wholesale')) FROM tickets
    UNION ALL SELECT 'negative_wait', COUNT(*) FILTER (WHERE start_time < request_time) FROM tickets
    UNION ALL SELECT 'negative_handling', COUNT(*) FILTER (WHERE finish_time < start_time) FROM tickets
    UNION ALL SELECT 'finish_without_start', COUNT(*) FILTER (WHERE finish_time IS NOT NULL AND start_time IS NULL) FROM tickets
    UNION ALL SELECT 'start_without_moderator', COUNT(*) FILTER (WHERE start_time IS NOT NULL AND moderator IS NULL) FROM tickets)
SELECT issue, CAST(n AS BIGINT) AS rows,
       CASE WHEN total > 0 THEN CAST(n AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM counts CROSS JOIN totals
