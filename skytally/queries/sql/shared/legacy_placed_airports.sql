SELECT a.*, legacy_continent_of(a.lat, a.lon) AS continent FROM clean_airports a
