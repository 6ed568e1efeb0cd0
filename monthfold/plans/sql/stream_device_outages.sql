-- Runs of three or more silent days once all readings have arrived.
WITH days AS (
    SELECT DISTINCT device_id, read_at::DATE AS day
    FROM device_readings
    WHERE device_id IS NOT NULL AND read_at IS NOT NULL
),
steps AS (
    SELECT *, lead(day) OVER (PARTITION BY device_id ORDER BY day) AS next_day
    FROM days
)
SELECT
    device_id,
    day + 1 AS first_silent_date,
    next_day - 1 AS last_silent_date,
    (next_day - day - 1)::INT AS silent_days
FROM steps
WHERE next_day - day > 3
