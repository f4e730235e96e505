-- Handled minutes per (moderator, clock hour), each ticket split over the
-- hours its handling spans; utilisation is handled minutes / 60.
WITH t AS (
    SELECT moderator, epoch_us(start_time) AS s, epoch_us(finish_time) AS f
    FROM tickets
    WHERE moderator IS NOT NULL AND finish_time > start_time),
p AS (
    SELECT moderator, s, f,
           unnest(generate_series(s - (s % 3600000000 + 3600000000) % 3600000000,
                                  (f - 1) - ((f - 1) % 3600000000 + 3600000000) % 3600000000,
                                  3600000000)) AS h
    FROM t)
SELECT moderator, make_timestamp(h) AS hour_start, COUNT(*) AS tickets,
       CAST(SUM(least(f, h + 3600000000) - greatest(s, h)) AS DOUBLE) / 60000000.0::DOUBLE AS handled_minutes,
       CAST(SUM(least(f, h + 3600000000) - greatest(s, h)) AS DOUBLE) / 3600000000.0::DOUBLE AS utilisation
FROM p GROUP BY moderator, h
