-- Days more than three standard deviations from their month's mean, compared in integers.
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
),
moments AS (
    SELECT *, count(*) OVER m AS n, sum(trip_count) OVER m AS s, sum(trip_count * trip_count) OVER m AS q
    FROM calendar
    WINDOW m AS (PARTITION BY vendor_id, activity_month)
)
SELECT
    vendor_id,
    trip_date,
    trip_count,
    s / n AS month_mean,
    sqrt(n * q - s * s) / n AS month_stddev,
    (n * trip_count - s) / sqrt(n * q - s * s) AS z_score
FROM moments
WHERE (n * trip_count - s) * (n * trip_count - s) > 9 * (n * q - s * s)
