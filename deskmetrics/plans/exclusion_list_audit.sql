-- Each listed moderator: times listed, first listing, tickets, last start date and whether it departed.
WITH tenure AS (@moderator_tenure@),
listed AS (
    SELECT moderator, COUNT(*) AS entries, MIN(listed_on) AS first_listed
    FROM excluded_moderators WHERE moderator IS NOT NULL GROUP BY moderator),
worked AS (
    SELECT moderator, COUNT(*) AS tickets, MAX(CAST(start_time AS DATE)) AS last_start_date
    FROM tickets WHERE moderator IS NOT NULL GROUP BY moderator)
SELECT l.moderator, l.entries, l.first_listed, COALESCE(w.tickets, 0) AS tickets, w.last_start_date,
       l.moderator IN (SELECT moderator FROM tenure WHERE moderator IS NOT NULL) AS departed
FROM listed l LEFT JOIN worked w ON w.moderator = l.moderator
