-- With sound tables, only days without a vendor or a date are missing.
SELECT
    vendor_id,
    pickup_datetime::DATE AS trip_date,
    count(*) AS raw_trips,
    count(*) AS daily_trips,
    nullif(count(*) FILTER (vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL), 0) AS compact_trips,
    if(compact_trips IS NULL, 'missing', 'match') AS status
FROM trips
GROUP BY vendor_id, trip_date
