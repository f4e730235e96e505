-- Workload, wait and handling figures side by side; wait and handling rows join on the moderator alone.
WITH workload AS (@moderator_workload@),
wait AS (@wait_time_sla@),
handling AS (@handling_time_sla@)
SELECT w.moderator, w.avg_num_of_answ_per_day, w.num_work_days, w.tot_per_day, w.avg_per_hour,
       s.moderator AS moderator_1, s.tot_num_start, s.wait_breach_pct, s.avg_time_start, s.quart1_time_start,
       s.med_time_start, s.quart3_time_start, s.max_time_start, s.avg_time_start_wh, s.med_time_start_wh,
       s.max_time_start_wh, s.avg_time_start_rep, s.med_time_start_rep, s.max_time_start_rep, s.team, s.shift,
       h.moderator AS moderator_2, h.tot_num_solv, h.handling_breach_pct, h.avg_time_solv, h.med_time_solv,
       h.max_time_solv, h.avg_time_solv_wh, h.med_time_solv_wh, h.max_time_solv_wh,
       h.team AS team_1, h.shift AS shift_1
FROM workload w
LEFT JOIN wait s ON s.moderator = w.moderator
LEFT JOIN handling h ON h.moderator = w.moderator
