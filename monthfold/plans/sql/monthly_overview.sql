-- Totals and active days per vendor and month.
SELECT
    vendor_id,
    date_trunc('month', pickup_datetime)::DATE AS activity_month,
    day(last_day(pickup_datetime))::INT AS days_in_month,
    count(DISTINCT pickup_datetime::DATE)::INT AS active_days,
    count(*) AS trip_count,
    coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
    coalesce(sum(trip_distance), 0) AS trip_distance,
    coalesce(sum(fare_amount), 0) AS fare_amount,
    coalesce(sum(extra), 0) AS extra,
    coalesce(sum(mta_tax), 0) AS mta_tax,
    coalesce(sum(tip_amount), 0) AS tip_amount,
    coalesce(sum(tolls_amount), 0) AS tolls_amount,
    coalesce(sum(total_amount), 0) AS total_amount,
    count(*) / days_in_month AS trips_per_day
FROM trips
WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY vendor_id, activity_month, days_in_month
