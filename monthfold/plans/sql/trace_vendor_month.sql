-- Vendor 2 in September 2019. With sound tables, all three show the same figures.
WITH figures AS (
    SELECT
        (30 - day(pickup_datetime))::INT AS reverse_day_index,
        unnest([
            'trip_count', 'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
            'tolls_amount', 'total_amount'
        ]) AS metric,
        unnest([
            1, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount
        ]) AS amount
    FROM trips
    WHERE vendor_id = 2 AND date_trunc('month', pickup_datetime) = DATE '2019-09-01'
),
grid AS (
    SELECT metric, unnest(range(31))::INT AS reverse_day_index FROM (SELECT DISTINCT metric FROM figures)
)
SELECT
    reverse_day_index,
    metric,
    DATE '2019-09-30' - reverse_day_index AS trip_date,
    CASE WHEN reverse_day_index = 30 THEN 'padding' WHEN count(f.metric) > 0 THEN 'active' ELSE 'idle' END AS slot_kind,
    sum(amount) AS raw_value,
    sum(amount) AS daily_value,
    coalesce(sum(amount), 0) AS compact_value
FROM grid
LEFT JOIN figures f USING (reverse_day_index, metric)
GROUP BY reverse_day_index, metric
