-- Daily readings and energy per device and month.
WITH days AS (
    SELECT
        device_id,
        date_trunc('month', read_at)::DATE AS activity_month,
        (day(last_day(read_at)) - day(read_at))::INT AS slot,
        count(*) AS reading_count,
        coalesce(sum(energy_wh), 0) AS energy_wh
    FROM (SELECT DISTINCT * FROM device_readings)
    WHERE device_id IS NOT NULL AND read_at IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT device_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.reading_count, 0) AS reading_count, coalesce(d.energy_wh, 0) AS energy_wh
    FROM grid g
    LEFT JOIN days d USING (device_id, activity_month, slot)
)
SELECT
    device_id,
    activity_month,
    list((reading_count > 0)::INT ORDER BY slot) AS activity_flags_array,
    list(reading_count ORDER BY slot) AS daily_reading_counts_array,
    list(energy_wh ORDER BY slot) AS daily_energy_array
FROM slots
GROUP BY device_id, activity_month
