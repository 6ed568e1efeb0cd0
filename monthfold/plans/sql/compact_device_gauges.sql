-- Daily temperature range and closing battery level per device and month.
WITH days AS (
    SELECT
        device_id,
        date_trunc('month', read_at)::DATE AS activity_month,
        (day(last_day(read_at)) - day(read_at))::INT AS slot,
        min(temperature_c) FILTER (NOT isnan(temperature_c)) AS coldest,
        max(temperature_c) FILTER (NOT isnan(temperature_c)) AS warmest,
        last(battery_pct ORDER BY read_at, reading_id) FILTER (battery_pct IS NOT NULL) AS battery
    FROM device_readings
    WHERE device_id IS NOT NULL AND read_at IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT device_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, d.coldest, d.warmest, d.battery
    FROM grid g
    LEFT JOIN days d USING (device_id, activity_month, slot)
)
SELECT
    device_id,
    activity_month,
    list(coldest ORDER BY slot) AS daily_min_temperatures_array,
    list(warmest ORDER BY slot) AS daily_max_temperatures_array,
    list(battery ORDER BY slot) AS daily_last_battery_array
FROM slots
GROUP BY ALL
