SELECT id, time, previous_time, km, km * 3600 / (time - previous_time) AS kmh FROM track_steps WHERE kmh > 2000
