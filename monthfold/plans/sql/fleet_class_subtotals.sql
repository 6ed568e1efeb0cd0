-- Vendors, trips, fares and tips by fleet class, year and month, with subtotals.
WITH classed AS (
    SELECT *, year(pickup_datetime)::INT AS activity_year, date_trunc('month', pickup_datetime)::DATE AS activity_month
    FROM trips
    LEFT JOIN dim_vendor USING (vendor_id)
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
)
SELECT
    CASE grouping(fleet_class, activity_year, activity_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'class' ELSE 'all'
    END AS grain,
    fleet_class,
    activity_year,
    activity_month,
    count(DISTINCT vendor_id) AS vendor_count,
    count(*) AS trip_count,
    coalesce(sum(fare_amount), 0) AS fare_amount,
    coalesce(sum(tip_amount), 0) AS tip_amount,
    avg(coalesce(classed.fare_amount, 0)) AS fare_per_trip
FROM classed
GROUP BY ROLLUP (fleet_class, activity_year, activity_month)
HAVING count(*) > 0
