-- Days worked and tickets per day for every moderator value, with in-shift output where available.
WITH thr AS (@shift_throughput@),
per_moderator AS (
    SELECT moderator, AVG(n) AS avg_num_of_answ_per_day, COUNT(*) AS num_work_days
    FROM (SELECT moderator, CAST(start_time AS DATE) AS d, COUNT(*) AS n FROM tickets GROUP BY 1, 2)
    GROUP BY moderator)
SELECT p.moderator, p.avg_num_of_answ_per_day, p.num_work_days,
       COALESCE(t.avg_req_per_day_as_avg_by_date, p.avg_num_of_answ_per_day) AS tot_per_day,
       t.avg_per_hour
FROM per_moderator p LEFT JOIN thr t ON t.moderator = p.moderator
