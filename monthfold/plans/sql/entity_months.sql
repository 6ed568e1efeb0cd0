-- The vendor-months that occur in the trips.
SELECT DISTINCT vendor_id, date_trunc('month', pickup_datetime)::DATE AS activity_month
FROM trips
