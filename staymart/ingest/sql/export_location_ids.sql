-- The distinct combinations of location and channel codes in the test log.
SELECT DISTINCT posa_continent, COLUMNS('^user_location_'), channel, COLUMNS('^hotel_') FROM test_log
