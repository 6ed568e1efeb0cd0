-- Distinct visitors per site in the 1, 7 and 28 days up to each active date.
WITH visits AS (
    SELECT DISTINCT site, visitor_id, hit_at::DATE AS day
    FROM web_hits
    WHERE site IS NOT NULL AND visitor_id IS NOT NULL AND hit_at IS NOT NULL
)
SELECT
    d.site,
    d.day AS activity_date,
    count(DISTINCT visitor_id) FILTER (v.day = d.day) AS daily_visitors,
    count(DISTINCT visitor_id) FILTER (v.day > d.day - 7) AS visitors_7d,
    count(DISTINCT visitor_id) AS visitors_28d
FROM (SELECT DISTINCT site, day FROM visits) d
JOIN visits v ON v.site = d.site AND v.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL
