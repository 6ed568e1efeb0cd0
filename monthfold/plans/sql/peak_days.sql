-- The busiest, quietest and median day of each vendor-month.
WITH days AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT vendor_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.trip_count, 0) AS trip_count
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
),
calendar AS (
    SELECT *, last_day(activity_month) - slot AS trip_date
    FROM slots
    WHERE slot < day(last_day(activity_month))
)
SELECT
    vendor_id,
    activity_month,
    first(trip_date ORDER BY trip_count DESC, trip_date) AS peak_date,
    max(trip_count) AS peak_trips,
    first(trip_date ORDER BY trip_count, trip_date) AS low_date,
    min(trip_count) AS low_trips,
    median(trip_count) AS median_trips
FROM calendar
GROUP BY ALL
