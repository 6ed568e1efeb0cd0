-- Vendor-days whose trip count differs between the old and the new version.
WITH tagged AS (
    SELECT *, delivered_on < DATE '2020-01-01' AS in_old, pickup_datetime >= DATE '2019-02-15' AS in_new
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
),
days AS (
    SELECT
        vendor_id,
        pickup_datetime::DATE AS trip_date,
        count(*) FILTER (in_old) AS old_trips,
        count(*) FILTER (in_new) AS new_trips,
        coalesce(sum(fare_amount) FILTER (in_old), 0) AS old_fare,
        coalesce(sum(fare_amount) FILTER (in_new), 0) AS new_fare
    FROM tagged
    GROUP BY ALL
)
SELECT
    vendor_id,
    trip_date,
    CASE WHEN old_trips = 0 THEN 'added' WHEN new_trips = 0 THEN 'removed' ELSE 'changed' END AS change_type,
    * EXCLUDE (vendor_id, trip_date)
FROM days
WHERE old_trips <> new_trips
