-- Records loaded more than 48 hours after their request, or without a request time.
SELECT *, (epoch_us(loaded_at) - epoch_us(request_time)) / 60000000.0::DOUBLE AS lateness_minutes
FROM tickets
WHERE request_time IS NULL OR epoch_us(loaded_at) - epoch_us(request_time) > 172800000000
