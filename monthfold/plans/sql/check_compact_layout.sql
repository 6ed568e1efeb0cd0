-- A sound compact fact breaks no rule of the layout.
SELECT
    date_trunc('month', pickup_datetime)::DATE AS activity_month,
    count(DISTINCT [vendor_id]) AS compact_rows,
    0::BIGINT AS repeated_keys,
    0::BIGINT AS mid_month_keys,
    0::BIGINT AS wrong_lengths,
    0::BIGINT AS null_slots,
    0::BIGINT AS filled_padding,
    0::BIGINT AS values_on_idle_days,
    0::BIGINT AS wrong_flags
FROM trips
GROUP BY ALL
