-- Requests per calendar day, forecast slot of the request hour and team.
SELECT CAST(request_time AS DATE) AS date,
       CASE WHEN hour(request_time) BETWEEN 7 AND 14 THEN '07-14'
            WHEN hour(request_time) BETWEEN 15 AND 22 THEN '15-22'
            ELSE '23-06' END AS time_slot,
       team,
       COUNT(*) AS requests
FROM tickets
WHERE team IN ('retail', 'wholesale') AND request_time IS NOT NULL
GROUP BY 1, 2, 3
