-- All 31 slots of every vendor-month that occurs.
WITH months AS (
    SELECT DISTINCT vendor_id, date_trunc('month', pickup_datetime)::DATE AS activity_month
    FROM trips
)
SELECT *, unnest(range(31))::INT AS reverse_day_index
FROM months
