-- Sessions once all hits have arrived.
WITH paused AS (
    SELECT *, hit_at - lag(hit_at) OVER (PARTITION BY site, visitor_id ORDER BY hit_at) AS pause
    FROM (SELECT DISTINCT * FROM web_hits)
    WHERE site IS NOT NULL AND visitor_id IS NOT NULL AND hit_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY site, visitor_id ORDER BY hit_at) AS number
    FROM paused
)
SELECT
    site,
    visitor_id,
    min(hit_at) AS session_start,
    max(hit_at) AS session_end,
    min(hit_at)::DATE AS session_date,
    count(*) AS hit_count
FROM numbered
GROUP BY site, visitor_id, number
