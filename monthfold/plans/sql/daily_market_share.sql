-- Every vendor's share of all trips per day and month.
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
market AS (
    SELECT
        *,
        sum(trip_count) OVER (PARTITION BY activity_month, slot) AS all_that_day,
        sum(trip_count) OVER (PARTITION BY activity_month) AS all_that_month
    FROM slots
)
SELECT
    vendor_id,
    activity_month,
    list(trip_count / greatest(all_that_day, 1) ORDER BY slot) AS daily_share_array,
    sum(trip_count) / any_value(all_that_month) AS month_share
FROM market
GROUP BY ALL
