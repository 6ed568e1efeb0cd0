"""Ready-to-run jobs over taxi trips, cab terminal readings and web hits.

Every job takes a SparkSession and the source data directory, and returns a DataFrame. Jobs that persist or can
reuse tables also take a :class:`~monthfold.sources.tables.Warehouse`; without one they use temporary
storage. The ``sql`` directory contains a reference query defining the expected output of each job with an exact result.
"""

from monthfold.plans.audience import (
    approx_site_visitors,
    site_active_visitors,
    visitor_retention,
)
from monthfold.plans.audits import (
    audit_trip_quality,
    check_compact_layout,
    compaction_density,
    estimate_compaction_gain,
    reconcile_three_tables,
    spot_check_sample,
    table_footprint,
    trace_vendor_month,
)
from monthfold.plans.exchange import (
    decode_day_strings,
    encode_day_strings,
    full_vendor_history,
    pivot_day_columns,
    validate_day_strings,
)
from monthfold.plans.layouts import (
    approx_fare_quantiles,
    compact_device_gauges,
    compact_payment_mix,
    compact_routes,
    compact_sparse_visitors,
    compact_zone_hours,
    repack_yearly,
    widen_sparse_visitors,
)
from monthfold.plans.learning import (
    cluster_vendor_weeks,
    forecast_daily_trips,
    predict_device_faults,
    score_unusual_months,
)
from monthfold.plans.load import (
    build_compact_fact,
    build_daily_fact,
    compact_from_daily_fact,
    compact_telemetry,
    compact_validated_trips,
    compact_web_activity,
    ingest_trips,
    load_published_files,
    rebuild_all_tables,
)
from monthfold.plans.lookups import (
    drill_down_month,
    expand_active_days,
    expand_all_slots,
    expand_calendar_days,
    lookup_compact_month,
    lookup_daily_month,
    lookup_raw_month,
)
from monthfold.plans.maintenance import (
    add_metric_array,
    append_nightly_slots,
    backfill_month,
    diff_compact_versions,
    expire_old_days,
    merge_late_trips,
    repair_stale_facts,
    upsert_day_restatements,
)
from monthfold.plans.reports import (
    clipped_baselines,
    daily_anomalies,
    daily_trend,
    date_range_totals,
    join_vendor_dimension,
    level_shifts,
    month_to_date_arrays,
    monthly_growth,
    monthly_overview,
    peak_days,
    top_vendors_per_month,
    vendor_activity_streaks,
    vendor_churn,
    weekday_profile,
)
from monthfold.plans.rollups import (
    daily_market_share,
    device_uptime_by_model,
    district_rollup_arrays,
    fleet_class_subtotals,
    owner_group_rollup,
    similar_zones,
    tier_history_totals,
    vendor_terminal_activity,
    zone_net_flow,
)
from monthfold.plans.stages import (
    collect_ordered_days,
    day_grid,
    dense_day_grid,
    entity_months,
    indexed_daily_rollup,
    preview_indexed_days,
    split_metric_arrays,
    trip_calendar_keys,
    zero_filled_days,
)
from monthfold.plans.streams import (
    stream_compact_fact,
    stream_compact_telemetry,
    stream_daily_fact,
    stream_device_outages,
    stream_ingest_trips,
    stream_web_sessions,
)

__all__ = [
    "add_metric_array",
    "append_nightly_slots",
    "approx_fare_quantiles",
    "approx_site_visitors",
    "audit_trip_quality",
    "backfill_month",
    "build_compact_fact",
    "build_daily_fact",
    "check_compact_layout",
    "clipped_baselines",
    "cluster_vendor_weeks",
    "collect_ordered_days",
    "compact_device_gauges",
    "compact_from_daily_fact",
    "compact_payment_mix",
    "compact_routes",
    "compact_sparse_visitors",
    "compact_telemetry",
    "compact_validated_trips",
    "compact_web_activity",
    "compact_zone_hours",
    "compaction_density",
    "daily_anomalies",
    "daily_market_share",
    "daily_trend",
    "date_range_totals",
    "day_grid",
    "decode_day_strings",
    "dense_day_grid",
    "device_uptime_by_model",
    "diff_compact_versions",
    "district_rollup_arrays",
    "drill_down_month",
    "encode_day_strings",
    "entity_months",
    "estimate_compaction_gain",
    "expand_active_days",
    "expand_all_slots",
    "expand_calendar_days",
    "expire_old_days",
    "fleet_class_subtotals",
    "forecast_daily_trips",
    "full_vendor_history",
    "indexed_daily_rollup",
    "ingest_trips",
    "join_vendor_dimension",
    "level_shifts",
    "load_published_files",
    "lookup_compact_month",
    "lookup_daily_month",
    "lookup_raw_month",
    "merge_late_trips",
    "month_to_date_arrays",
    "monthly_growth",
    "monthly_overview",
    "owner_group_rollup",
    "peak_days",
    "pivot_day_columns",
    "predict_device_faults",
    "preview_indexed_days",
    "rebuild_all_tables",
    "reconcile_three_tables",
    "repack_yearly",
    "repair_stale_facts",
    "score_unusual_months",
    "similar_zones",
    "site_active_visitors",
    "split_metric_arrays",
    "spot_check_sample",
    "stream_compact_fact",
    "stream_compact_telemetry",
    "stream_daily_fact",
    "stream_device_outages",
    "stream_ingest_trips",
    "stream_web_sessions",
    "table_footprint",
    "tier_history_totals",
    "top_vendors_per_month",
    "trace_vendor_month",
    "trip_calendar_keys",
    "upsert_day_restatements",
    "validate_day_strings",
    "vendor_activity_streaks",
    "vendor_churn",
    "vendor_terminal_activity",
    "visitor_retention",
    "weekday_profile",
    "widen_sparse_visitors",
    "zero_filled_days",
    "zone_net_flow",
]
