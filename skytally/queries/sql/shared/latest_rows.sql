SELECT * FROM timed_flights WHERE recency = 1
