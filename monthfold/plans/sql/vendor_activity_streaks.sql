-- Unbroken runs of active days per vendor.
WITH days AS (
    SELECT vendor_id, pickup_datetime::DATE AS day, count(*) AS trips
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY vendor_id ORDER BY day)::INT AS island
    FROM days
),
streaks AS (
    SELECT
        vendor_id,
        min(day) AS start_date,
        max(day) AS end_date,
        count(*)::INT AS streak_days,
        sum(trips)::BIGINT AS trip_count
    FROM islands
    GROUP BY vendor_id, island
)
SELECT *, (start_date - lag(end_date) OVER (PARTITION BY vendor_id ORDER BY start_date) - 1)::INT AS idle_days_before
FROM streaks
