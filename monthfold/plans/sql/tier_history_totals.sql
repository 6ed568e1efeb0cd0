-- Daily trips and fares per licence tier and month.
WITH changes AS (
    SELECT *
    FROM vendor_tiers
    WHERE valid_from IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY vendor_id, valid_from)
),
tagged AS (
    SELECT t.*, c.tier
    FROM (SELECT * FROM trips WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL) t
    ASOF LEFT JOIN changes c ON t.vendor_id = c.vendor_id AND t.pickup_datetime::DATE >= c.valid_from
),
days AS (
    SELECT
        tier,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_amount
    FROM tagged
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT tier, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.trip_count, 0) AS trip_count, coalesce(d.fare_amount, 0) AS fare_amount
    FROM grid g
    LEFT JOIN days d ON g.tier IS NOT DISTINCT FROM d.tier
        AND g.activity_month = d.activity_month AND g.slot = d.slot
),
sizes AS (
    SELECT
        tier AS sized,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        count(DISTINCT vendor_id) AS size
    FROM tagged
    GROUP BY ALL
)
SELECT
    tier,
    activity_month,
    any_value(size) AS vendor_count,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array
FROM slots
JOIN sizes USING (activity_month)
WHERE sized IS NOT DISTINCT FROM tier
GROUP BY tier, activity_month
