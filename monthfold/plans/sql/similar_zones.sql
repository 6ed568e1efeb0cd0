-- For each pickup zone, the three zones with the highest positive correlation of daily trips.
WITH days AS (
    SELECT pickup_zone_id AS zone_id, pickup_datetime::DATE AS day, count(*) AS trips
    FROM trips
    WHERE pickup_zone_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT month_end - unnest(range(day(month_end)))::INT AS day
    FROM (SELECT DISTINCT last_day(day) AS month_end FROM days)
),
series AS (
    SELECT zone_id, day, coalesce(trips, 0) AS trips
    FROM (SELECT zone_id, unnest((SELECT list(day) FROM calendar)) AS day FROM (SELECT DISTINCT zone_id FROM days))
    LEFT JOIN days USING (zone_id, day)
),
scored AS (
    SELECT a.zone_id, b.zone_id AS similar_zone_id, round(corr(a.trips, b.trips), 6) AS correlation
    FROM series a
    JOIN series b ON a.day = b.day AND a.zone_id <> b.zone_id
    GROUP BY ALL
)
SELECT
    zone_id,
    row_number() OVER (PARTITION BY zone_id ORDER BY correlation DESC, similar_zone_id)::INT AS similarity_rank,
    similar_zone_id,
    correlation
FROM scored
WHERE correlation > 0 AND isfinite(correlation)
QUALIFY similarity_rank <= 3
