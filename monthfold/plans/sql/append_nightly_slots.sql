-- The table after the loads of March 31, April 1 and April 2, 2020.
WITH days AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_amount,
        max(pickup_datetime::DATE) FILTER (pickup_datetime >= DATE '2020-03-31') AS load_date
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime < DATE '2020-04-03'
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT vendor_id, activity_month FROM days)
),
slots AS (
    SELECT
        g.*,
        coalesce(d.trip_count, 0) AS trip_count,
        coalesce(d.fare_amount, 0) AS fare_amount,
        d.load_date
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
)
SELECT
    vendor_id,
    activity_month,
    list((trip_count > 0)::INT ORDER BY slot) AS activity_flags_array,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array,
    max(load_date) AS last_load_date
FROM slots
GROUP BY vendor_id, activity_month
