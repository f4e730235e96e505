-- One alert per distinct ticket picked up after the 45-minute wait limit.
SELECT DISTINCT id_request, moderator, team, request_time, start_time,
       (epoch_us(start_time) - epoch_us(request_time)) / 60000000.0::DOUBLE AS wait_minutes
FROM tickets
WHERE epoch_us(start_time) - epoch_us(request_time) > 2700000000
