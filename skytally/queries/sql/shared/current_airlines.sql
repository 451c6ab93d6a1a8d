SELECT icao, arg_max_null(known(name), ord) AS name FROM airlines GROUP BY icao
