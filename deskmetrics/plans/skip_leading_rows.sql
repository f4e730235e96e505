-- Ingested rows without the five smallest row numbers of each workbook.
WITH ingested AS (@workbook_ingest@),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_num) AS rn FROM ingested)
SELECT source_file, row_num, id_request, moderator, team, request_time, start_time, finish_time
FROM ranked WHERE rn > 5
