-- Monthly trips against the month before and the year before.
WITH months AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        count(*) AS trip_count
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    coalesce(p.trip_count, 0) AS previous_month_trips,
    coalesce(y.trip_count, 0) AS previous_year_trips,
    (m.trip_count - p.trip_count) / p.trip_count AS month_growth,
    (m.trip_count - y.trip_count) / y.trip_count AS year_growth
FROM months m
LEFT JOIN months p ON p.vendor_id = m.vendor_id AND p.activity_month = m.activity_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.vendor_id = m.vendor_id AND y.activity_month = m.activity_month - INTERVAL 1 YEAR
