-- Four arrays of every vendor-month as comma-separated text.
WITH days AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
        coalesce(sum(fare_amount), 0) AS fare_amount
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT vendor_id, activity_month FROM days)
),
slots AS (
    SELECT
        g.*,
        coalesce(d.trip_count, 0) AS trip_count,
        coalesce(d.passenger_count, 0) AS passenger_count,
        coalesce(d.fare_amount, 0) AS fare_amount
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
)
SELECT
    vendor_id,
    activity_month,
    string_agg((trip_count > 0)::INT, ',' ORDER BY slot) AS flags_text,
    string_agg(trip_count, ',' ORDER BY slot) AS counts_text,
    string_agg(passenger_count, ',' ORDER BY slot) AS passengers_text,
    string_agg(
        if(isfinite(fare_amount), replace(printf('%.2f', fare_amount), '-0.00', '0.00'), ''), ',' ORDER BY slot
    ) AS fares_text
FROM slots
GROUP BY ALL
