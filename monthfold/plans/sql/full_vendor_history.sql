-- Compact rows from the trips, and from the archive for months without trips.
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
from_trips AS (
    SELECT
        vendor_id,
        activity_month,
        list((trip_count > 0)::INT ORDER BY slot) AS activity_flags_array,
        list(trip_count ORDER BY slot) AS daily_trip_counts_array,
        list(fare_amount ORDER BY slot) AS daily_fare_amounts_array
    FROM slots
    GROUP BY vendor_id, activity_month
),
fields AS (
    SELECT
        *,
        [trim(field, ' ') FOR field IN string_split(counts_text, ',')] AS counts,
        [trim(field, ' ') FOR field IN string_split(fares_text, ',')] AS fares,
        day(last_day(activity_month)) AS month_length
    FROM archive_months
),
checked AS (
    SELECT
        *,
        CASE
            WHEN vendor_id IS NULL OR activity_month IS NULL OR day(activity_month) <> 1 THEN 'bad_key'
            WHEN len(counts) IS DISTINCT FROM 31 OR len(fares) IS DISTINCT FROM 31 THEN 'bad_length'
            WHEN NOT list_bool_and([regexp_full_match(field, '\d{1,9}') FOR field IN counts])
                OR NOT list_bool_and([regexp_full_match(field, '-?\d{1,9}(\.\d\d?)?') FOR field IN fares])
                THEN 'bad_number'
            WHEN list_bool_or(
                [try_cast(field AS DOUBLE) <> 0 FOR field IN counts[month_length + 1:] || fares[month_length + 1:]]
            ) THEN 'bad_padding'
        END AS flaw
    FROM fields
),
archived AS (
    SELECT vendor_id, activity_month, [(field::BIGINT > 0)::INT FOR field IN counts], counts::BIGINT[], fares::DOUBLE[]
    FROM checked
    WHERE flaw IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY vendor_id, activity_month)
)
SELECT *, 'current' AS origin FROM from_trips
UNION ALL
SELECT *, 'archive' FROM archived ANTI JOIN from_trips USING (vendor_id, activity_month)
