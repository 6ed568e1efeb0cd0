-- Vendor 2's trips of September 2019.
SELECT *, 2019 AS year
FROM trips
WHERE vendor_id = 2 AND date_trunc('month', pickup_datetime) = DATE '2019-09-01'
ORDER BY pickup_datetime
