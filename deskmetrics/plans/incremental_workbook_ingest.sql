-- Once every workbook has landed, the incremental ingest equals the one-off ingest.
SELECT * FROM (@workbook_ingest@)
