-- For every scorecard row: the moderator, and its id if it started a ticket after 2020-11-22, else 0.
WITH card AS (@moderator_scorecard@),
after AS (
    SELECT DISTINCT moderator FROM tickets
    WHERE moderator IS NOT NULL AND CAST(start_time AS DATE) > DATE '2020-11-22')
SELECT c.moderator, CAST(COALESCE(a.moderator, 0) AS BIGINT) AS active_id
FROM card c LEFT JOIN after a ON a.moderator = c.moderator
