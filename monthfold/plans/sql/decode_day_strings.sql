-- The last sound archived line of each vendor-month, as typed arrays.
WITH fields AS (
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
)
SELECT
    vendor_id,
    activity_month,
    line_id,
    [(field::BIGINT > 0)::INT FOR field IN counts] AS activity_flags_array,
    counts::BIGINT[] AS daily_trip_counts_array,
    fares::DOUBLE[] AS daily_fare_amounts_array
FROM checked
WHERE flaw IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY vendor_id, activity_month)
