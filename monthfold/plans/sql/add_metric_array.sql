-- The compact fact with an eleventh array of surcharges.
WITH days AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
        coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
        coalesce(sum(trip_distance), 0) AS trip_distance,
        coalesce(sum(fare_amount), 0) AS fare_amount,
        coalesce(sum(extra), 0) AS extra,
        coalesce(sum(mta_tax), 0) AS mta_tax,
        coalesce(sum(tip_amount), 0) AS tip_amount,
        coalesce(sum(tolls_amount), 0) AS tolls_amount,
        coalesce(sum(total_amount), 0) AS total_amount,
        coalesce(sum(improvement_surcharge), 0) AS improvement_surcharge
    FROM trips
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
        coalesce(d.trip_distance, 0) AS trip_distance,
        coalesce(d.fare_amount, 0) AS fare_amount,
        coalesce(d.extra, 0) AS extra,
        coalesce(d.mta_tax, 0) AS mta_tax,
        coalesce(d.tip_amount, 0) AS tip_amount,
        coalesce(d.tolls_amount, 0) AS tolls_amount,
        coalesce(d.total_amount, 0) AS total_amount,
        coalesce(d.improvement_surcharge, 0) AS improvement_surcharge
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
)
SELECT
    vendor_id,
    activity_month,
    list((trip_count > 0)::INT ORDER BY slot) AS activity_flags_array,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(passenger_count ORDER BY slot) AS daily_passenger_counts_array,
    list(trip_distance ORDER BY slot) AS daily_trip_distances_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array,
    list(extra ORDER BY slot) AS daily_extra_amounts_array,
    list(mta_tax ORDER BY slot) AS daily_mta_taxes_array,
    list(tip_amount ORDER BY slot) AS daily_tip_amounts_array,
    list(tolls_amount ORDER BY slot) AS daily_tolls_amounts_array,
    list(total_amount ORDER BY slot) AS daily_total_amounts_array,
    list(improvement_surcharge ORDER BY slot) AS daily_surcharges_array
FROM slots
GROUP BY vendor_id, activity_month
