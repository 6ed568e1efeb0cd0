-- Totals per vendor from February 10 through September 20, 2019.
SELECT
    vendor_id,
    count(DISTINCT pickup_datetime::DATE)::INT AS active_days,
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
WHERE vendor_id IS NOT NULL AND pickup_datetime::DATE BETWEEN DATE '2019-02-10' AND DATE '2019-09-20'
GROUP BY ALL
