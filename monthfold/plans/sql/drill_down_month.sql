-- Vendor 2's active days of September 2019.
SELECT
    vendor_id,
    date_trunc('month', pickup_datetime)::DATE AS activity_month,
    pickup_datetime::DATE AS trip_date,
    count(*) AS trip_count,
    coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
    coalesce(sum(trip_distance), 0) AS trip_distance,
    coalesce(sum(fare_amount), 0) AS fare_amount,
    coalesce(sum(extra), 0) AS extra,
    coalesce(sum(mta_tax), 0) AS mta_tax,
    coalesce(sum(tip_amount), 0) AS tip_amount,
    coalesce(sum(tolls_amount), 0) AS tolls_amount,
    coalesce(sum(total_amount), 0) AS total_amount
FROM trips
WHERE vendor_id = 2 AND date_trunc('month', pickup_datetime) = DATE '2019-09-01'
GROUP BY ALL
ORDER BY trip_date
