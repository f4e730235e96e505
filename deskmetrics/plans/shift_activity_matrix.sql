-- Matrix cells of each window's hours for that window's members.
WITH matrix AS (@activity_matrix@),
members AS (@shift_members@)
SELECT mb.shift_window, mx.hour_of_start, mx.moderator, mx.avg_num_of_made_req
FROM matrix mx JOIN members mb ON mb.moderator = mx.moderator
WHERE (mb.shift_window = '7-14' AND mx.hour_of_start BETWEEN 7 AND 14)
   OR (mb.shift_window = '15-22' AND mx.hour_of_start BETWEEN 15 AND 22)
