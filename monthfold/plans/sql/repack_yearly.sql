-- Daily trips and fares per vendor and year, December 31 first.
WITH days AS (
    SELECT
        vendor_id,
        year(pickup_datetime)::INT AS activity_year,
        make_date(year(pickup_datetime), 12, 31) - pickup_datetime::DATE AS slot,
        count(*) AS trips,
        sum(fare_amount) AS fare
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(366)) AS slot
    FROM (SELECT DISTINCT vendor_id, activity_year FROM days)
)
SELECT
    vendor_id,
    activity_year,
    list(coalesce(trips, 0) ORDER BY slot) AS daily_trip_counts_array,
    list(coalesce(fare, 0) ORDER BY slot) AS daily_fare_amounts_array
FROM grid
LEFT JOIN days USING (vendor_id, activity_year, slot)
GROUP BY ALL
