-- Trips and eight sums per vendor and day.
SELECT
    vendor_id,
    date_trunc('month', pickup_datetime)::TIMESTAMP AS activity_month,
    pickup_datetime::DATE AS trip_date,
    count(*) AS trip_count,
    sum(passenger_count)::BIGINT AS total_passenger_count,
    sum(trip_distance) AS total_trip_distance,
    sum(fare_amount) AS total_fare_amount,
    sum(extra) AS total_extra,
    sum(mta_tax) AS total_mta_tax,
    sum(tip_amount) AS total_tip_amount,
    sum(tolls_amount) AS total_tolls_amount,
    sum(total_amount) AS total_total_amount
FROM trips
GROUP BY ALL
