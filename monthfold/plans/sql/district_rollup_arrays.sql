-- Daily trips and fares per district and month.
WITH tagged AS (
    SELECT *
    FROM trips
    LEFT JOIN dim_zone ON zone_id = pickup_zone_id
    WHERE pickup_datetime IS NOT NULL
),
days AS (
    SELECT
        district,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_amount
    FROM tagged
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT district, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.trip_count, 0) AS trip_count, coalesce(d.fare_amount, 0) AS fare_amount
    FROM grid g
    LEFT JOIN days d ON g.district IS NOT DISTINCT FROM d.district
        AND g.activity_month = d.activity_month AND g.slot = d.slot
),
sizes AS (
    SELECT
        district AS sized,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        count(DISTINCT pickup_zone_id) AS size
    FROM tagged
    GROUP BY ALL
)
SELECT
    district,
    activity_month,
    any_value(size) AS zone_count,
    list((trip_count > 0)::INT ORDER BY slot) AS activity_flags_array,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array
FROM slots
JOIN sizes USING (activity_month)
WHERE sized IS NOT DISTINCT FROM district
GROUP BY district, activity_month
