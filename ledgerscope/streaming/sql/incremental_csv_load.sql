-- Without ids and load times.
SELECT * FROM ${etl_load}
