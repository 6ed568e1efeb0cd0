-- Daily hits per visitor and month.
WITH days AS (
    SELECT
        visitor_id,
        date_trunc('month', hit_at)::DATE AS activity_month,
        (day(last_day(hit_at)) - day(hit_at))::INT AS slot,
        count(*) AS event_count
    FROM (SELECT DISTINCT * FROM web_hits)
    WHERE visitor_id IS NOT NULL AND hit_at IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT visitor_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.event_count, 0) AS event_count
    FROM grid g
    LEFT JOIN days d USING (visitor_id, activity_month, slot)
)
SELECT visitor_id, activity_month, list(event_count ORDER BY slot) AS daily_event_counts_array
FROM slots
GROUP BY visitor_id, activity_month
