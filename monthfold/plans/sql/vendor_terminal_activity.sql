WITH terminal_days AS (
    SELECT vendor_id, read_at::DATE AS day, count(DISTINCT device_id) AS devices, sum(energy_wh) AS energy
    FROM (SELECT DISTINCT reading_id, device_id, read_at, energy_wh FROM device_readings)
    JOIN dim_device USING (device_id)
    WHERE vendor_id IS NOT NULL AND read_at IS NOT NULL
    GROUP BY ALL
),
trip_days AS (
    SELECT vendor_id, pickup_datetime::DATE AS day, count(*) AS trips FROM trips GROUP BY ALL
),
grid AS (
    SELECT *, CASE WHEN slot < day(last_day(activity_month)) THEN last_day(activity_month) - slot END AS day
    FROM (
        SELECT *, unnest(range(31))::INT AS slot
        FROM (SELECT DISTINCT vendor_id, date_trunc('month', day)::DATE AS activity_month FROM terminal_days)
    )
)
SELECT
    vendor_id,
    activity_month,
    list(coalesce(devices, 0) ORDER BY slot) AS daily_active_devices_array,
    list(coalesce(energy, 0) ORDER BY slot) AS daily_energy_array,
    list(coalesce(trips, 0) ORDER BY slot) AS daily_trip_counts_array,
    (count(devices) FILTER (trips IS NULL))::INT AS days_without_trips,
    (count(trips) FILTER (devices IS NULL))::INT AS days_without_readings,
    coalesce(sum(energy), 0) / sum(trips)::BIGINT AS energy_per_trip
FROM grid
LEFT JOIN terminal_days USING (vendor_id, day)
LEFT JOIN trip_days USING (vendor_id, day)
GROUP BY vendor_id, activity_month
