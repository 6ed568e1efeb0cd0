-- Daily trips, distances and fares per route and month.
WITH days AS (
    SELECT
        pickup_zone_id,
        dropoff_zone_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(trip_distance), 0) AS trip_distance,
        coalesce(sum(fare_amount), 0) AS fare_amount
    FROM trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT pickup_zone_id, dropoff_zone_id, activity_month FROM days)
),
slots AS (
    SELECT
        g.*,
        coalesce(d.trip_count, 0) AS trip_count,
        coalesce(d.trip_distance, 0) AS trip_distance,
        coalesce(d.fare_amount, 0) AS fare_amount
    FROM grid g
    LEFT JOIN days d ON g.pickup_zone_id IS NOT DISTINCT FROM d.pickup_zone_id
        AND g.dropoff_zone_id IS NOT DISTINCT FROM d.dropoff_zone_id
        AND g.activity_month = d.activity_month AND g.slot = d.slot
)
SELECT
    pickup_zone_id,
    dropoff_zone_id,
    activity_month,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(trip_distance ORDER BY slot) AS daily_trip_distances_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array
FROM slots
GROUP BY pickup_zone_id, dropoff_zone_id, activity_month
