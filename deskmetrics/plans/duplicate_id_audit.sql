-- Distinct non-NULL request ids against rows with a request id.
SELECT COUNT(DISTINCT id_request) AS distinct_ids, COUNT(id_request) AS non_null_ids
FROM tickets
