-- The ten busiest vendors of each month.
WITH months AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_amount
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    activity_month,
    row_number() OVER (PARTITION BY activity_month ORDER BY trip_count DESC, vendor_id)::INT AS vendor_rank,
    vendor_id,
    vendor_name,
    trip_count,
    fare_amount
FROM months
LEFT JOIN dim_vendor USING (vendor_id)
QUALIFY vendor_rank <= 10
