-- New, retained, returned and lost vendors per month.
WITH months AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        count(*) AS trip_count
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
present AS (
    SELECT vendor_id, activity_month, activity_month = min(activity_month) OVER (PARTITION BY vendor_id) AS is_new
    FROM months
),
carried AS (
    SELECT vendor_id, (activity_month + INTERVAL 1 MONTH)::DATE AS activity_month, true AS was_active
    FROM months
)
SELECT
    activity_month,
    count(is_new) AS active_vendors,
    count(*) FILTER (is_new) AS new_vendors,
    count(*) FILTER (NOT is_new AND was_active) AS retained_vendors,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_vendors,
    count(*) FILTER (is_new IS NULL) AS lost_vendors
FROM present
FULL JOIN carried USING (vendor_id, activity_month)
GROUP BY ALL
