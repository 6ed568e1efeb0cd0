-- The first 50 rows of the indexed daily summary.
SELECT
    vendor_id,
    date_trunc('month', pickup_datetime)::DATE AS activity_month,
    (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS reverse_day_index,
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
ORDER BY vendor_id NULLS FIRST, activity_month NULLS FIRST, reverse_day_index NULLS FIRST
LIMIT 50
