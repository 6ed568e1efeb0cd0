-- Every vendor-month's trip counts as 31 columns.
WITH days AS (
    SELECT
        vendor_id,
        date_trunc('month', pickup_datetime)::DATE AS activity_month,
        (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS slot,
        count(*) AS trip_count
    FROM trips
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(31))::INT AS slot
    FROM (SELECT DISTINCT vendor_id, activity_month FROM days)
),
slots AS (
    SELECT g.*, coalesce(d.trip_count, 0) AS trip_count
    FROM grid g
    LEFT JOIN days d USING (vendor_id, activity_month, slot)
)
SELECT *
FROM slots
PIVOT (
    any_value(trip_count) FOR slot IN (
        0 AS day_0, 1 AS day_1, 2 AS day_2, 3 AS day_3, 4 AS day_4, 5 AS day_5, 6 AS day_6, 7 AS day_7,
        8 AS day_8, 9 AS day_9, 10 AS day_10, 11 AS day_11, 12 AS day_12, 13 AS day_13, 14 AS day_14,
        15 AS day_15, 16 AS day_16, 17 AS day_17, 18 AS day_18, 19 AS day_19, 20 AS day_20, 21 AS day_21,
        22 AS day_22, 23 AS day_23, 24 AS day_24, 25 AS day_25, 26 AS day_26, 27 AS day_27, 28 AS day_28,
        29 AS day_29, 30 AS day_30
    )
)
