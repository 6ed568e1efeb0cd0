-- Running trips and fares from the 1st of each month.
WITH days AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_amount
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT vendor_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.trip_count, 0) AS trip_count, coalesce(d.fare_amount, 0) AS fare_amount
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
),
running AS (
    SELECT *, sum(trip_count) OVER so_far AS trips, sum(fare_amount) OVER so_far AS fare
    FROM slots
    WINDOW so_far AS (PARTITION BY vendor_id, activity_month ORDER BY slot DESC)
)
SELECT
    vendor_id,
    activity_month,
    list(trips::BIGINT ORDER BY slot) AS running_trip_counts_array,
    list(fare ORDER BY slot) AS running_fare_amounts_array
FROM running
GROUP BY ALL
