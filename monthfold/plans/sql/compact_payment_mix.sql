-- Daily trips, fares and tips per vendor, payment type and month.
WITH keyed AS (
    SELECT *, coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_key
    FROM trips
),
days AS (
    SELECT
        vendor_id,
        payment_key,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_amount,
        coalesce(sum(tip_amount), 0) AS tip_amount
    FROM keyed
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT vendor_id, payment_key, activity_month FROM days)
),
slots AS (
    SELECT
        g.*,
        coalesce(d.trip_count, 0) AS trip_count,
        coalesce(d.fare_amount, 0) AS fare_amount,
        coalesce(d.tip_amount, 0) AS tip_amount
    FROM grid g
    LEFT JOIN days d USING (vendor_id, payment_key, activity_month, slot)
)
SELECT
    vendor_id,
    payment_key,
    activity_month,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array,
    list(tip_amount ORDER BY slot) AS daily_tip_amounts_array
FROM slots
GROUP BY vendor_id, payment_key, activity_month
