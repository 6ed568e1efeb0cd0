-- Daily trips and fares of every vendor together with all that it owns.
WITH RECURSIVE members(owner_id, vendor_id) AS (
    SELECT vendor_id, vendor_id FROM dim_vendor
    UNION
    SELECT m.owner_id, v.vendor_id FROM members m JOIN dim_vendor v ON v.parent_vendor_id = m.vendor_id
),
tagged AS (
    SELECT *
    FROM trips
    JOIN members USING (vendor_id)
    WHERE pickup_datetime IS NOT NULL
),
days AS (
    SELECT
        owner_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(fare_amount), 0) AS fare_amount
    FROM tagged
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT owner_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.trip_count, 0) AS trip_count, coalesce(d.fare_amount, 0) AS fare_amount
    FROM grid g
    LEFT JOIN days d ON g.owner_id IS NOT DISTINCT FROM d.owner_id
        AND g.activity_month = d.activity_month AND g.slot = d.slot
),
sizes AS (
    SELECT
        owner_id AS sized,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        count(DISTINCT vendor_id) AS size
    FROM tagged
    GROUP BY ALL
)
SELECT
    owner_id,
    activity_month,
    any_value(size) AS active_members,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array
FROM slots
JOIN sizes USING (activity_month)
WHERE sized IS NOT DISTINCT FROM owner_id
GROUP BY owner_id, activity_month
