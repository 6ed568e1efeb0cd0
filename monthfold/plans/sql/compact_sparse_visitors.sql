-- A day mask and the hits of active days per visitor and month.
WITH days AS (
    SELECT
        visitor_id,
        date_trunc('month', hit_at)::DATE AS activity_month,
        (day(last_day(hit_at)) - day(hit_at))::INT AS slot,
        count(*) AS event_count
    FROM (SELECT DISTINCT * FROM web_hits)
    WHERE visitor_id IS NOT NULL AND hit_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    visitor_id,
    activity_month,
    sum(2 ** slot)::INT AS activity_mask,
    count(*)::INT AS active_days,
    list(event_count ORDER BY slot) AS active_event_counts
FROM days
GROUP BY ALL
