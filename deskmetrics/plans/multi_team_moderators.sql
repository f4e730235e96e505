-- Moderators whose rows carry two or more team spellings.
SELECT moderator, list_sort(list_distinct(list(team))) AS teams, COUNT(*) AS rows
FROM tickets WHERE moderator IS NOT NULL AND team IS NOT NULL
GROUP BY moderator HAVING COUNT(DISTINCT team) >= 2
