-- Typed ticket rows of every workbook's first sheet; headers matched by trimmed, case-folded name.
WITH sheet AS (SELECT * FROM sheet_cells WHERE sheet_index = 0),
headers AS (
    SELECT file_name, lower(trim(value)) AS field, MIN(col_ref) AS col_ref
    FROM sheet
    WHERE row_num = 1
      AND lower(trim(value)) IN ('id_request', 'moderator', 'team', 'request_time', 'start_time', 'finish_time')
    GROUP BY 1, 2),
cells AS (
    SELECT s.file_name, s.row_num, h.field, s.cell_type, s.value, s.date1904,
           (s.value IS NULL OR trim(s.value) = '') AS empty
    FROM sheet s JOIN headers h ON h.file_name = s.file_name AND h.col_ref = s.col_ref
    WHERE s.row_num >= 2),
typed AS (
    SELECT *,
           CASE WHEN NOT empty AND field IN ('id_request', 'moderator') THEN
               CASE WHEN cell_type = 'n' THEN
                        CASE WHEN TRY_CAST(value AS DOUBLE) = floor(TRY_CAST(value AS DOUBLE))
                                  AND abs(TRY_CAST(value AS DOUBLE)) < 9007199254740992.0
                             THEN CAST(TRY_CAST(value AS DOUBLE) AS BIGINT) END
                    WHEN cell_type IN ('s', 'inlineStr') AND regexp_full_match(trim(value), '[0-9]+')
                        THEN TRY_CAST(trim(value) AS BIGINT) END
           END AS as_id,
           CASE WHEN NOT empty AND field IN ('request_time', 'start_time', 'finish_time') THEN
               CASE WHEN cell_type = 'n' THEN
                        CASE WHEN date1904 THEN TIMESTAMP '1904-01-01 00:00:00' ELSE TIMESTAMP '1899-12-30 00:00:00' END
                        + to_milliseconds(CAST(round(TRY_CAST(value AS DOUBLE) * 86400000.0::DOUBLE) AS BIGINT))
                    WHEN cell_type IN ('s', 'inlineStr') AND regexp_full_match(value, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}')
                        THEN try_strptime(value, '%d.%m.%Y %H:%M') END
           END AS as_ts
    FROM cells),
rows AS (
    SELECT file_name AS source_file, row_num,
           bool_or(NOT empty) AS has_content,
           bool_or(NOT empty AND ((field IN ('id_request', 'moderator') AND as_id IS NULL)
                                  OR (field IN ('request_time', 'start_time', 'finish_time') AND as_ts IS NULL))) AS unreadable,
           MAX(as_id) FILTER (WHERE field = 'id_request') AS id_request,
           MAX(as_id) FILTER (WHERE field = 'moderator') AS moderator,
           MAX(value) FILTER (WHERE field = 'team' AND NOT empty) AS team,
           MAX(as_ts) FILTER (WHERE field = 'request_time') AS request_time,
           MAX(as_ts) FILTER (WHERE field = 'start_time') AS start_time,
           MAX(as_ts) FILTER (WHERE field = 'finish_time') AS finish_time
    FROM typed GROUP BY 1, 2)
SELECT source_file, row_num, id_request, moderator, team, request_time, start_time, finish_time
FROM rows
WHERE has_content AND NOT unreadable AND id_request IS NOT NULL
