-- Daily trips with a trailing seven-day mean and the change from the day before.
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
    trip_date,
    trip_count,
    sum(trip_count) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS trailing_mean,
    (2 * trip_count - sum(trip_count) OVER (by_date RANGE INTERVAL 1 DAY PRECEDING))::BIGINT AS day_change
FROM calendar
WINDOW by_date AS (PARTITION BY vendor_id ORDER BY trip_date)
