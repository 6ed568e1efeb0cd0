"""Estimate non-additive metrics with mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import day_of, month_of
from monthfold.functions.sql import all_not_null
from monthfold.operators.pack import pack_slots
from monthfold.operators.rollup import filter_attributable_events, add_month_and_slot
from monthfold.spec import MONTH, FactSpec

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# A KLL sketch is exact up to this many values. Above that, rank error is within 0.3% with 99% confidence.
QUANTILE_ITEMS = 1000


def daily_sketches(raw: DataFrame, spec: FactSpec, member_col: str) -> DataFrame:
    """Build a HyperLogLog sketch of the non-null values of ``member_col`` per entity and day."""
    grouped = (
        filter_attributable_events(raw, spec)
        .filter(all_not_null(member_col))
        .groupBy(*spec.keys, day_of(spec.time).alias(spec.date))
    )
    return grouped.agg(F.hll_sketch_agg(member_col, SKETCH_BITS).alias("sketch"))


def compact_sketches(sketches: DataFrame, spec: FactSpec, label: str) -> DataFrame:
    """Pack daily estimates into an array, and estimate monthly distinct counts from the union of the sketches."""
    array_col = f"daily_{label}_array"
    monthly_col = f"monthly_{label}"
    slots = add_month_and_slot(sketches, spec).withColumn(
        array_col, F.hll_sketch_estimate("sketch")
    )
    monthly_aggs = [
        F.count("*").cast("int").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(monthly_col),
    ]
    packed = pack_slots(slots, spec.keys, MONTH, [array_col], also=monthly_aggs)
    return packed.select(*spec.row_keys, "active_days", array_col, monthly_col)


def compact_quantiles(raw: DataFrame, spec: FactSpec, metric_name: str) -> DataFrame:
    """Estimate a measure's monthly median and 95th percentile, along with an array of its daily medians.

    Null and NaN values are excluded. Daily KLL sketches are merged to produce the monthly sketch.
    """
    metric = spec.metric(metric_name)
    label = metric.label
    value = F.col(metric.source).cast("double")
    array_col = f"daily_median_{label}s_array"
    valid_events = filter_attributable_events(raw, spec).filter(
        value.isNotNull() & ~F.isnan(value)
    )
    sketches = valid_events.groupBy(*spec.keys, day_of(spec.time).alias(spec.date)).agg(
        F.count("*").alias("_count"),
        F.kll_sketch_agg_double(value, QUANTILE_ITEMS).alias("_sketch"),
    )

    def get_quantile(sketch: Column, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))

    merged = F.kll_merge_agg_double("_sketch", QUANTILE_ITEMS)
    monthly_aggs = {
        f"{label}_count": F.sum("_count"),
        f"month_median_{label}": get_quantile(merged, 0.5),
        f"month_p95_{label}": get_quantile(merged, 0.95),
    }
    slots = add_month_and_slot(sketches, spec).withColumn(
        array_col, get_quantile(F.col("_sketch"), 0.5)
    )
    aggs = [agg.alias(name) for name, agg in monthly_aggs.items()]
    return pack_slots(
        slots, spec.keys, MONTH, [array_col], fill=None, also=aggs
    ).select(*spec.row_keys, *monthly_aggs, array_col)


def estimate_row_reduction(
    raw: DataFrame, time_col: str, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the daily and compact row counts for each candidate key.

    All candidates share one scan, and each task shuffles only its sketches.
    """
    grains = {"daily_rows": day_of(time_col), "compact_rows": month_of(time_col)}
    hashes = raw.select(
        *(
            F.when(all_not_null(*keys, time_col), F.xxhash64(*keys, period)).alias(
                f"{grain}_{index}"
            )
            for index, keys in enumerate(candidates.values())
            for grain, period in grains.items()
        )
    )

    def build_stats(index: int, name: str) -> Column:
        return F.struct(
            F.lit(name).alias("candidate_key"),
            F.count(f"daily_rows_{index}").alias("raw_rows"),
            *(
                F.hll_sketch_estimate(
                    F.hll_sketch_agg(f"{g}_{index}", SKETCH_BITS)
                ).alias(g)
                for g in grains
            ),
        )

    estimates = hashes.agg(
        F.array(
            *(build_stats(*candidate) for candidate in enumerate(candidates))
        ).alias("_all")
    )
    reduction = F.try_divide("daily_rows", "compact_rows")
    return estimates.select(F.inline_outer("_all")).withColumn(
        "row_reduction", reduction
    )
