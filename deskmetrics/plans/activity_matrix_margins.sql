-- Summed and mean typical hourly output of each window member over the window's active hours.
WITH sm AS (@shift_activity_matrix@)
SELECT shift_window, moderator,
       SUM(avg_num_of_made_req) AS sum_per_day, AVG(avg_num_of_made_req) AS avg_per_day
FROM sm GROUP BY 1, 2
