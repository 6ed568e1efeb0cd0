-- Every trip with its pickup year.
SELECT *, year(pickup_datetime)::INT AS year
FROM trips
