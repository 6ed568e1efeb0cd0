"""Predefined fact specs for taxi trips, cab terminal readings and web hits."""

from __future__ import annotations

from monthfold.spec import FactSpec, Metric

TRIPS = FactSpec(
    entity="vendor",
    keys=("vendor_id",),
    time="pickup_datetime",
    date="trip_date",
    count=Metric.count("trip_count", "daily_trip_counts_array", label="trips"),
    # The published column names of the compact vendor fact, in table order.
    measures=(
        Metric.sum("passenger_count", "daily_passenger_counts_array", dtype="bigint"),
        Metric.sum("trip_distance", "daily_trip_distances_array"),
        Metric.sum("fare_amount", "daily_fare_amounts_array", label="fare"),
        Metric.sum("extra", "daily_extra_amounts_array"),
        Metric.sum("mta_tax", "daily_mta_taxes_array"),
        Metric.sum("tip_amount", "daily_tip_amounts_array"),
        Metric.sum("tolls_amount", "daily_tolls_amounts_array"),
        Metric.sum("total_amount", "daily_total_amounts_array"),
    ),
)
TRIP_COUNTS = TRIPS.only()
TRIP_FARES = TRIPS.only("fare_amount")
ZONE_TRIPS = TRIPS.per("zone", "pickup_zone_id")
SURCHARGE_METRIC = Metric.sum("improvement_surcharge", "daily_surcharges_array")


def to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


# Maps the facts' source columns to their names in the published taxi files.
PUBLISHED_COLUMNS = {
    name: to_camel_case(name) for name in TRIPS.plus(SURCHARGE_METRIC).sources
} | {
    "vendor_id": "vendorID",
    "pickup_datetime": "tpepPickupDateTime",
}
CAMEL_CASE_TRIPS = TRIPS.reading(PUBLISHED_COLUMNS)

READINGS = FactSpec(
    entity="device",
    keys=("device_id",),
    time="read_at",
    count=Metric.count("reading_count", "daily_reading_counts_array", label="readings"),
    measures=(Metric.sum("energy_wh", "daily_energy_array", label="energy"),),
)

SITE_HITS = FactSpec(
    entity="site",
    keys=("site",),
    time="hit_at",
    count=Metric.count("event_count", "daily_event_counts_array", label="events"),
    flags=False,
)
VISITOR_HITS = SITE_HITS.per("visitor", "visitor_id")
SITE_VISITOR_HITS = SITE_HITS.per("visitor", "site", "visitor_id")
