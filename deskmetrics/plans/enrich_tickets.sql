-- Every ticket row with wait and handling minutes and the request and start hours.
SELECT id_request, moderator, team, request_time, start_time, finish_time,
       (epoch_us(start_time) - epoch_us(request_time)) / 60000000.0::DOUBLE AS time_req_to_start,
       (epoch_us(finish_time) - epoch_us(start_time)) / 60000000.0::DOUBLE AS time_start_end,
       CAST(hour(request_time) AS BIGINT) AS hour_of_request,
       CAST(hour(start_time) AS BIGINT) AS hour_of_start
FROM tickets
