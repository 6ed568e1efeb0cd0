-- Daily trips and fares after the latest valid correction of each day.
WITH reported AS (
    SELECT vendor_id, pickup_datetime::DATE AS trip_date, count(*) AS trips, coalesce(sum(fare_amount), 0) AS fare
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
winners AS (
    SELECT
        vendor_id,
        trip_date,
        if(change_kind = 'set', stated_trips, 0) AS trips,
        if(change_kind = 'set', coalesce(stated_fare, 0), 0) AS fare
    FROM day_restatements
    WHERE vendor_id IS NOT NULL AND trip_date IS NOT NULL
        AND (change_kind = 'void' OR change_kind = 'set' AND stated_trips > 0)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, trip_date ORDER BY issued_at DESC, restatement_id DESC) = 1
),
days AS (
    SELECT
        vendor_id,
        date_trunc('month', trip_date)::DATE AS activity_month,
        (day(last_day(trip_date)) - day(trip_date))::INT AS slot,
        coalesce(w.trips, r.trips) AS trip_count,
        coalesce(w.fare, r.fare) AS fare_amount,
        w.trips AS restated
    FROM reported r
    FULL JOIN winners w USING (vendor_id, trip_date)
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT vendor_id, activity_month FROM days)
),
slots AS (
    SELECT
        g.*,
        coalesce(d.trip_count, 0) AS trip_count,
        coalesce(d.fare_amount, 0) AS fare_amount,
        d.restated
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
)
SELECT
    vendor_id,
    activity_month,
    list((trip_count > 0)::INT ORDER BY slot) AS activity_flags_array,
    list(trip_count ORDER BY slot) AS daily_trip_counts_array,
    list(fare_amount ORDER BY slot) AS daily_fare_amounts_array,
    count(restated)::INT AS restated_days
FROM slots
GROUP BY vendor_id, activity_month
HAVING max(trip_count) > 0
