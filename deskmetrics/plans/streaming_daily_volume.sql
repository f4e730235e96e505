-- Once the whole table has streamed through: requests and same-team pick-ups per day.
SELECT * FROM (@daily_volume_by_team@)
