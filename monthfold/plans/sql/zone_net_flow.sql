-- Daily departures, arrivals and their difference per zone and month.
WITH ends AS (
    SELECT pickup_zone_id AS zone_id, pickup_datetime AS moment, 1 AS departure, 0 AS arrival FROM trips
    UNION ALL
    SELECT dropoff_zone_id, dropoff_datetime, 0, 1 FROM trips
),
days AS (
    SELECT
        zone_id,
        date_trunc('month', moment)::DATE AS activity_month,
        (day(last_day(moment)) - day(moment))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(departure), 0)::BIGINT AS departure,
        coalesce(sum(arrival), 0)::BIGINT AS arrival
    FROM ends
    WHERE zone_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT zone_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.departure, 0) AS departure, coalesce(d.arrival, 0) AS arrival
    FROM grid g
    LEFT JOIN days d USING (zone_id, activity_month, slot)
)
SELECT
    zone_id,
    activity_month,
    list(departure ORDER BY slot) AS daily_departures_array,
    list(arrival ORDER BY slot) AS daily_arrivals_array,
    list(arrival - departure ORDER BY slot) AS daily_net_inflow_array
FROM slots
GROUP BY ALL
