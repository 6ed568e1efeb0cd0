-- Active devices per day and monthly uptime per model.
WITH days AS (
    SELECT
        device_id,
        date_trunc('month', read_at)::DATE AS activity_month,
        (day(last_day(read_at)) - day(read_at))::INT AS slot,
        count(*) AS reading_count
    FROM device_readings
    WHERE device_id IS NOT NULL AND read_at IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT device_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.reading_count, 0) AS reading_count
    FROM grid g
    LEFT JOIN days d USING (device_id, activity_month, slot)
),
models AS (
    SELECT device_model, activity_month, slot, count(*) AS devices, count(*) FILTER (reading_count > 0) AS active
    FROM slots
    LEFT JOIN dim_device USING (device_id)
    GROUP BY ALL
)
SELECT
    device_model,
    activity_month,
    devices AS reporting_devices,
    list(active ORDER BY slot) AS daily_active_devices_array,
    sum(active) / (devices * day(last_day(activity_month))) AS uptime
FROM models
GROUP BY device_model, activity_month, devices
