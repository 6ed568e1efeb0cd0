-- Mean trips and fares per vendor and weekday.
WITH days AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count,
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
    SELECT g.*, coalesce(d.trip_count, 0) AS trip_count, coalesce(d.fare_amount, 0) AS fare_amount
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
),
calendar AS (
    SELECT *, last_day(activity_month) - slot AS trip_date
    FROM slots
    WHERE slot < day(last_day(activity_month))
)
SELECT
    vendor_id,
    isodow(trip_date)::INT AS iso_weekday,
    count(*)::INT AS calendar_days,
    count(*) FILTER (calendar.trip_count > 0)::INT AS active_days,
    sum(calendar.trip_count)::BIGINT AS trip_count,
    avg(calendar.trip_count) AS mean_trips,
    avg(fare_amount) AS mean_fare
FROM calendar
GROUP BY ALL
