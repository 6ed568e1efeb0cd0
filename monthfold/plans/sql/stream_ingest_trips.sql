-- Control totals of the raw table once all trips have arrived.
SELECT
    year(pickup_datetime)::INT AS year,
    delivered_on,
    count(*) AS row_count,
    count(DISTINCT vendor_id) AS vendor_count,
    coalesce(sum(fare_amount), 0) AS fare_amount
FROM trips
GROUP BY ALL
