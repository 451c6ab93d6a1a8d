SELECT a.*, continent_of(a.lat, a.lon) AS continent FROM current_airports a
