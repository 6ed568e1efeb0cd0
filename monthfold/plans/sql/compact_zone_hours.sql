-- Hourly trips and fares per pickup zone and day, the last hour first.
WITH hours AS (
    SELECT
        pickup_zone_id,
        pickup_datetime::DATE AS trip_date,
        hour(pickup_datetime) AS hour,
        count(*) AS trips,
        sum(fare_amount) AS fare
    FROM trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(24)) AS hour
    FROM (SELECT DISTINCT pickup_zone_id, trip_date FROM hours)
)
SELECT
    g.pickup_zone_id,
    g.trip_date,
    list(coalesce(trips, 0) ORDER BY g.hour DESC) AS hourly_trip_counts_array,
    list(coalesce(fare, 0) ORDER BY g.hour DESC) AS hourly_fare_amounts_array
FROM grid g
LEFT JOIN hours h
    ON g.pickup_zone_id IS NOT DISTINCT FROM h.pickup_zone_id AND g.trip_date = h.trip_date AND g.hour = h.hour
GROUP BY ALL
