-- Monthly control totals of the three tables.
SELECT
    date_trunc('month', pickup_datetime)::DATE AS activity_month,
    count(*) AS raw_rows,
    count(DISTINCT (vendor_id, pickup_datetime::DATE)) AS daily_rows,
    count(DISTINCT [vendor_id]) AS compact_rows,
    count(*) AS daily_trips,
    count(*) FILTER (vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL) AS compact_trips,
    count(*) FILTER (vendor_id IS NULL OR pickup_datetime IS NULL) AS lost_trips
FROM trips
GROUP BY ALL
