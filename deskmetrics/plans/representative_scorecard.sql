-- The scorecard without listed moderators (NULL entries exclude nothing) and without the join columns.
WITH card AS (@moderator_scorecard@)
SELECT moderator, avg_num_of_answ_per_day, num_work_days, tot_per_day, avg_per_hour,
       tot_num_start, wait_breach_pct, avg_time_start, quart1_time_start, med_time_start, quart3_time_start,
       max_time_start, avg_time_start_wh, med_time_start_wh, max_time_start_wh, avg_time_start_rep,
       med_time_start_rep, max_time_start_rep, team, shift, tot_num_solv, handling_breach_pct, avg_time_solv,
       med_time_solv, max_time_solv, avg_time_solv_wh, med_time_solv_wh, max_time_solv_wh
FROM card
WHERE moderator IS NULL
   OR moderator NOT IN (SELECT moderator FROM excluded_moderators WHERE moderator IS NOT NULL)
