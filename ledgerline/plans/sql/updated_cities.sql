-- Distinct names of cities valid from 2015-01-01 on.
SELECT DISTINCT city_name FROM cities WHERE valid_from >= TIMESTAMP '2015-01-01 00:00:00'
