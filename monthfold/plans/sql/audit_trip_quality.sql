-- Problem rows per vendor and delivery month.
SELECT
    vendor_id,
    date_trunc('month', delivered_on)::DATE AS delivery_month,
    count(*) AS row_count,
    count(*) FILTER (pickup_datetime IS NULL) AS null_pickups,
    count(*) FILTER (pickup_datetime::DATE NOT BETWEEN DATE '2009-01-01' AND delivered_on) AS stray_pickups,
    count(*) FILTER (delivered_on - pickup_datetime::DATE > 1) AS late_rows,
    count(*) FILTER (total_amount < 0) AS negative_totals,
    count(*) FILTER (
        passenger_count + trip_distance + fare_amount + extra + mta_tax + tip_amount + tolls_amount + total_amount
        IS NULL
    ) AS null_measures,
    count(*) - count(DISTINCT trips) AS repeated_rows
FROM trips
GROUP BY ALL
