-- Shift label of every moderator value: in both windows, one window, or none.
WITH members AS (@shift_members@),
early AS (SELECT moderator FROM members WHERE shift_window = '7-14'),
late AS (SELECT moderator FROM members WHERE shift_window = '15-22')
SELECT m.moderator,
       CASE WHEN e.moderator IS NOT NULL AND l.moderator IS NOT NULL THEN 'in both'
            WHEN e.moderator IS NOT NULL THEN '7-14'
            WHEN l.moderator IS NOT NULL THEN '15-22'
            ELSE 'Not found' END AS shift
FROM (SELECT DISTINCT moderator FROM tickets) m
LEFT JOIN early e ON e.moderator = m.moderator
LEFT JOIN late l ON l.moderator = m.moderator
