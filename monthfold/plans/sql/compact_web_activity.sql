-- Daily events and session starts per site and month.
WITH marked AS (
    SELECT
        site,
        hit_at,
        hit_at - lag(hit_at) OVER (PARTITION BY site, visitor_id ORDER BY hit_at) AS pause,
        (visitor_id IS NOT NULL AND (pause IS NULL OR pause > INTERVAL 30 MINUTES))::INT AS session_count
    FROM (SELECT DISTINCT * FROM web_hits)
    WHERE site IS NOT NULL AND hit_at IS NOT NULL
),
days AS (
    SELECT
        site,
        date_trunc('month', hit_at)::DATE AS activity_month,
        (day(last_day(hit_at)) - day(hit_at))::INT AS slot,
        count(*) AS event_count,
        coalesce(sum(session_count), 0)::BIGINT AS session_count
    FROM marked
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT site, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.event_count, 0) AS event_count, coalesce(d.session_count, 0) AS session_count
    FROM grid g
    LEFT JOIN days d USING (site, activity_month, slot)
)
SELECT
    site,
    activity_month,
    list(event_count ORDER BY slot) AS daily_event_counts_array,
    list(session_count ORDER BY slot) AS daily_session_counts_array
FROM slots
GROUP BY site, activity_month
