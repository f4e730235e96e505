-- Every distinct record once.
SELECT DISTINCT * FROM tickets
