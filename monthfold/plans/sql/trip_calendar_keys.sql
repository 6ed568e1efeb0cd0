-- Every trip with its date, month and slot.
SELECT
    *,
    pickup_datetime::DATE AS trip_date,
    date_trunc('month', pickup_datetime)::DATE AS activity_month,
    (day(last_day(pickup_datetime)) - day(pickup_datetime))::INT AS reverse_day_index
FROM trips
