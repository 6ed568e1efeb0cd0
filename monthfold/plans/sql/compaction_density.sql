-- Compact rows by kind of entity and number of active days.
WITH events AS (
    SELECT 'vendor' AS entity_kind, vendor_id AS entity, pickup_datetime::DATE AS day FROM trips
    UNION ALL
    SELECT 'device', device_id, read_at::DATE FROM device_readings
    UNION ALL
    SELECT 'visitor', visitor_id, hit_at::DATE FROM web_hits
),
months AS (
    SELECT entity_kind, count(DISTINCT day)::INT AS active_days
    FROM events
    WHERE entity IS NOT NULL AND day IS NOT NULL
    GROUP BY entity_kind, entity, date_trunc('month', day)
),
kinds AS (
    SELECT entity_kind, avg(active_days) AS row_reduction FROM months GROUP BY ALL
)
SELECT entity_kind, active_days, count(*) AS compact_rows, sum(active_days)::BIGINT AS daily_rows, row_reduction
FROM months
JOIN kinds USING (entity_kind)
GROUP BY ALL
