"""Reconcile the raw, daily and compact tables, and measure the savings from compaction.

Tables are compared with a union and a group-by, which acts as a null-safe outer join of any number of tables
in one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthfold.functions.arrays import array_total, activity_flags
from monthfold.functions.dates import slot_to_date, day_of, days_in_month, month_of
from monthfold.functions.sql import (
    any_of,
    identifier,
    aliased_expr,
    all_not_null,
    union_by_name,
    string_literal,
)
from monthfold.operators.expand import expand, explode_slots
from monthfold.operators.rollup import (
    filter_attributable_events,
    daily_rollup,
    add_month_and_slot,
)
from monthfold.operators.summaries import monthly_totals
from monthfold.sources.files import scan_table
from monthfold.spec import FLAGS, MASK, MONTH, SLOT, SLOTS, FactSpec, Metric

COMPARED_TABLES = ("raw", "daily", "compact")
# The absolute tolerance is half a cent. The relative one covers summation-order error over billions of doubles.
TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-9


def reconcile(
    compact: DataFrame,
    daily: DataFrame,
    raw: DataFrame,
    spec: FactSpec,
    tolerance: float = TOLERANCE,
    relative_tolerance: float = RELATIVE_TOLERANCE,
    raw_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compare every metric of every entity-day across the three tables.

    Returns each table's count (null if it lacks the day) and a ``status``: ``missing`` if the compact table
    lacks the day, ``unexpected`` if another table does, ``mismatch`` if the day is duplicated, the counts differ
    or any sum is out of tolerance, and ``match`` otherwise. The allowed difference is ``tolerance`` plus
    ``relative_tolerance`` times the sum of the day's absolute finite raw values. A null sum counts as 0; NaN and
    each infinity equal only themselves.

    ``raw_sums`` maps output names to extra expressions over the raw rows, which are summed per day but not compared.
    """
    raw_sums = raw_sums or {}
    raw_col, daily_col, compact_col = count_cols = [
        f"{table}_{spec.count.label}" for table in COMPARED_TABLES
    ]
    status = (
        F.when(F.isnull(compact_col), "missing")
        .when(F.isnull(raw_col) | F.isnull(daily_col), "unexpected")
        .when(F.col("differs"), "mismatch")
        .otherwise("match")
    )
    expected = compute_expected_daily(
        raw,
        spec,
        relative_tolerance,
        [F.sum(value).alias(name) for name, value in raw_sums.items()],
    )
    comparison = compare_days(
        compact, daily, expected, spec, tolerance, carried=raw_sums
    )
    return comparison.select(
        *spec.keys, spec.date, *count_cols, status.alias("status"), *raw_sums
    )


def compute_expected_daily(
    raw: DataFrame,
    spec: FactSpec,
    relative_tolerance: float = RELATIVE_TOLERANCE,
    extra_aggs: Collection[Column] = (),
) -> DataFrame:
    """Aggregate raw events into daily facts, adding a floating-point tolerance per measure and any ``extra_aggs``."""

    def build_tolerance(measure: Metric) -> Column:
        magnitude = f"abs(double({identifier(measure.source)}))"
        return aliased_expr(
            f"sum(if({magnitude} < double('inf'), {magnitude} * {relative_tolerance:.17e}, 0))",
            _tolerance_column_name(measure),
        )

    return daily_rollup(raw, spec, *map(build_tolerance, spec.measures), *extra_aggs)


def _tolerance_column_name(measure: Metric) -> str:
    return f"_leeway_{measure.name}"


def compare_days(
    compact: DataFrame,
    daily: DataFrame,
    expected: DataFrame,
    spec: FactSpec,
    tolerance: float = TOLERANCE,
    carried: Collection[str] = (),
) -> DataFrame:
    """Compare both fact tables with the output of :func:`compute_expected_daily` per entity-day.

    Returns each table's count and a ``differs`` flag for duplicates or mismatches among the tables that have
    the day. The ``carried`` columns of ``expected`` are passed through.
    """
    day_keys = [*spec.keys, spec.date]

    def align_schema(
        table: str, df: DataFrame, columns: list[str], *extra_cols: str
    ) -> DataFrame:
        values = (
            aliased_expr(f"coalesce({identifier(column)}, 0)", m.name)
            for column, m in zip(columns, spec.metrics)
        )
        return df.select(
            *day_keys,
            F.lit(COMPARED_TABLES.index(table)).alias("_side"),
            *values,
            *extra_cols,
        )

    def count_events(table: str) -> Column:
        count = f"sum({identifier(spec.count.name)}) FILTER (WHERE _side = {COMPARED_TABLES.index(table)})"
        return aliased_expr(count, f"{table}_{spec.count.label}")

    def build_mismatch_sql(metric: Metric) -> str:
        high, low = (
            f"{agg_func}({identifier(metric.name)})" for agg_func in ("max", "min")
        )
        if metric == spec.count:
            return f"{high} != {low}"
        max_diff = f"{tolerance:.17e} + coalesce(max({identifier(_tolerance_column_name(metric))}), 0)"
        return f"{high} != {low} AND double({high}) - {low} > {max_diff}"

    daily_cols = [metric.daily for metric in spec.metrics]
    combined = union_by_name(
        align_schema(
            "raw",
            expected,
            daily_cols,
            *map(_tolerance_column_name, spec.measures),
            *carried,
        ),
        align_schema("daily", daily, daily_cols),
        align_schema(
            "compact", expand(compact, spec), [metric.name for metric in spec.metrics]
        ),
    )
    has_duplicates = "count(*) > bit_count(bit_or(shiftleft(1, _side)))"
    differs = aliased_expr(
        " OR ".join([has_duplicates, *map(build_mismatch_sql, spec.metrics)]), "differs"
    )
    # A valid table has one row per entity-day, so partial aggregation before the shuffle would not help.
    grouped = combined.repartition(*day_keys).groupBy(day_keys)
    return grouped.agg(
        *map(count_events, COMPARED_TABLES),
        differs,
        *(F.sum(name).alias(name) for name in carried),
    )


def trace_month(
    compact: DataFrame, daily: DataFrame, raw: DataFrame, spec: FactSpec, month: date
) -> DataFrame:
    """Return the raw, daily and compact values per slot and metric, given one entity-month of each table.

    Values missing from a table are null. The result is empty if all three inputs are empty.
    """

    def unpivot_metrics(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
        pairs = (
            f"{string_literal(m.name)}, double({identifier(column)})"
            for m, column in zip(spec.metrics, columns)
        )
        stack_expr = (
            f"stack({len(columns)}, {', '.join(pairs)}) AS (metric, {table}_value)"
        )
        return df.selectExpr(SLOT, stack_expr, f"{table == 'raw'} AS _active")

    daily_cols = [metric.daily for metric in spec.metrics]
    combined = union_by_name(
        unpivot_metrics(
            "raw", add_month_and_slot(daily_rollup(raw, spec), spec), daily_cols
        ),
        unpivot_metrics("daily", add_month_and_slot(daily, spec), daily_cols),
        unpivot_metrics(
            "compact",
            explode_slots(compact, spec),
            [metric.name for metric in spec.metrics],
        ),
    )
    slot_grid = (
        combined.select("metric")
        .distinct()
        .withColumn(SLOT, F.explode(F.lit(list(range(SLOTS)))))
    )
    slot_kind = F.when(F.col(SLOT) >= days_in_month(F.lit(month)), "padding").when(
        F.bool_or("_active"), "active"
    )
    grouped = union_by_name(combined, slot_grid).groupBy(SLOT, "metric")
    return grouped.agg(
        slot_to_date(F.lit(month), SLOT).alias(spec.date),
        slot_kind.otherwise("idle").alias("slot_kind"),
        *(F.sum(f"{table}_value").alias(f"{table}_value") for table in COMPARED_TABLES),
    )


def filter_unexpected_mismatches(report: DataFrame, spec: FactSpec) -> DataFrame:
    """Return the failures in a :func:`reconcile` report. Rows with a null key or date are expected to be missing."""
    expected_status = F.when(all_not_null(*spec.keys, spec.date), "match").otherwise(
        "missing"
    )
    return report.filter(F.col("status") != expected_status)


def collapse_matching_days(report: DataFrame, spec: FactSpec) -> DataFrame:
    """Aggregate matching days in a :func:`reconcile` report into one row per entity-month, dated the first.

    All other days keep their own rows. ``daily_rows`` counts how many of a row's days exist in the daily table.
    """
    report_date = F.when(F.col("status") == "match", month_of(spec.date)).otherwise(
        F.col(spec.date)
    )
    metric_cols = report.drop(*spec.keys, spec.date, "status").columns
    # The comparison tasks already hold wide rows for every day, so repartition to aggregate in a separate stage.
    repartitioned = report.withColumn(spec.date, report_date).repartition(
        *spec.keys, spec.date
    )
    return repartitioned.groupBy(*spec.keys, spec.date, "status").agg(
        *(F.sum(name).alias(name) for name in metric_cols),
        F.count(f"daily_{spec.count.label}").alias("daily_rows"),
    )


def layout_violations(spec: FactSpec) -> dict[str, Column]:
    """Map each layout rule to a predicate that is true when a compact row violates it."""
    arrays = [F.col(name) for name in spec.columns[len(spec.row_keys) :]]
    counts = F.col(spec.count.array)

    def any_slot_matches(predicate: Callable[[Column, Column], Column]) -> Column:
        return any_of(F.size(F.filter(array, predicate)) > 0 for array in arrays)

    def has_nonzero_padding(array: Column) -> Column:
        return F.exists(
            F.slice(array, days_in_month(MONTH) + 1, F.size(array)),
            lambda value: value != 0,
        )

    return {
        "mid_month_keys": F.dayofmonth(MONTH) != 1,
        "wrong_lengths": any_of(~F.size(array).eqNullSafe(SLOTS) for array in arrays),
        "null_slots": any_slot_matches(lambda value, _: value.isNull()),
        "filled_padding": any_of(map(has_nonzero_padding, arrays)),
        "values_on_idle_days": any_slot_matches(
            lambda value, slot: (value != 0) & (F.get(counts, slot) <= 0)
        ),
        "wrong_flags": (
            F.col(FLAGS) != activity_flags(counts) if spec.flags else F.lit(False)
        ),
    }


def check_layout(compact: DataFrame, spec: FactSpec) -> DataFrame:
    """Count the rows that violate each layout rule per month, using only the compact table.

    Reports assume these rules hold, so run this on tables that other tools have written or modified.
    """
    rules = layout_violations(spec)
    per_key = compact.groupBy(spec.row_keys).agg(
        F.count("*").alias("_rows"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    return per_key.groupBy(month_of(MONTH).alias(MONTH)).agg(
        F.sum("_rows").alias("compact_rows"),
        F.sum(F.col("_rows") - 1).alias("repeated_keys"),
        *(F.sum(name).alias(name) for name in rules),
    )


def control_totals(
    compact: DataFrame, daily: DataFrame, raw: DataFrame, spec: FactSpec
) -> DataFrame:
    """Return monthly row counts for all three tables and event totals for the two fact tables."""
    daily_col = f"daily_{spec.count.label}"
    compact_col = f"compact_{spec.count.label}"
    one = F.lit(1)
    combined = union_by_name(
        raw.select(day_of(spec.time).alias("_day"), one.alias("raw_rows")),
        daily.select(
            F.col(spec.date).alias("_day"),
            one.alias("daily_rows"),
            F.col(spec.count.daily).alias(daily_col),
        ),
        compact.select(
            F.col(MONTH).alias("_day"),
            one.alias("compact_rows"),
            array_total(spec.count.array, "bigint").alias(compact_col),
        ),
    )
    count_cols = ["raw_rows", "daily_rows", "compact_rows", daily_col, compact_col]
    totals = combined.groupBy(month_of("_day").alias(MONTH)).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )
    return totals.withColumn(
        f"lost_{spec.count.label}", F.col("raw_rows") - F.col(compact_col)
    )


def entity_totals(
    compact: DataFrame, report: DataFrame, spec: FactSpec, raw_sums: Collection[str]
) -> DataFrame:
    """Return the raw row count, ``raw_sums``, daily row count and compact totals per entity-month.

    The raw and daily values come from ``report``, the output of :func:`collapse_matching_days`.
    """
    raw_rows = F.col(f"raw_{spec.count.label}").alias("raw_rows")
    combined = union_by_name(
        report.select(
            *spec.keys,
            month_of(spec.date).alias(MONTH),
            raw_rows,
            *raw_sums,
            "daily_rows",
        ),
        monthly_totals(compact, spec),
    )
    sums = (
        aliased_expr(f"coalesce(sum({identifier(name)}), 0)", name)
        for name in combined.columns[len(spec.row_keys) :]
    )
    return combined.groupBy(spec.row_keys).agg(*sums)


def spot_check(
    compact: DataFrame, raw: DataFrame, spec: FactSpec, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return compact and raw totals for a deterministic random sample of entity-months.

    Both tables are sampled by a hash of the keys as they are scanned, so raw events need no join and the
    sample does not depend on row order. A total is null if its table lacks the month.
    """
    if not 0 <= rate <= 1:
        raise ValueError("rate must lie between 0 and 1")
    is_sampled = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *spec.row_keys), 11
    ) < int(rate * 2**53)
    compact_totals = monthly_totals(
        compact.filter(all_not_null(*spec.row_keys) & is_sampled), spec
    )
    events = (
        filter_attributable_events(raw, spec)
        .withColumn(MONTH, month_of(spec.time))
        .filter(is_sampled)
    )
    combined = union_by_name(
        compact_totals.withColumnsRenamed(
            {metric.name: f"compact_{metric.label}" for metric in spec.metrics}
        ),
        events.select(
            *spec.row_keys,
            F.lit(1).alias(f"raw_{spec.count.label}"),
            *(
                F.coalesce(measure.source, F.lit(0)).alias(f"raw_{measure.label}")
                for measure in spec.measures
            ),
        ),
    )
    metric_cols = [
        f"{table}_{metric.label}"
        for metric in spec.metrics
        for table in ("compact", "raw")
    ]
    return combined.groupBy(spec.row_keys).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def table_footprint(
    spark: SparkSession, tables: Mapping[str, str], baseline: str
) -> DataFrame:
    """Return each catalog table's row count, storage size and row reduction factor relative to ``baseline``.

    ``tables`` maps display names to catalog names. No data columns are read.
    """

    def compute_table_stats(label: str, name: str) -> DataFrame:
        files = (
            scan_table(spark, name)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
        )
        return files.agg(
            F.lit(label).alias("table_name"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_bytes"),
        )

    stats = union_by_name(
        *(compute_table_stats(label, name) for label, name in tables.items())
    ).agg(
        F.collect_list(F.struct("*")).alias("_tables"),
        F.max(F.when(F.col("table_name") == baseline, F.col("row_count"))).alias(
            "_baseline_rows"
        ),
    )
    return stats.select("_baseline_rows", F.inline("_tables")).select(
        "table_name",
        "row_count",
        F.try_divide("_baseline_rows", "row_count").alias("row_reduction"),
        "size_bytes",
        F.round(F.col("size_bytes") / 1024**2, 2).alias("size_mb"),
        F.round(F.col("size_bytes") / 1024**3, 2).alias("size_gb"),
    )


def activity_density(masks: Mapping[str, DataFrame]) -> DataFrame:
    """Return a histogram of active days per compact row and the overall row reduction for each entity kind."""
    active_day_dfs = [
        df.select(
            F.lit(kind).alias("entity_kind"), F.bit_count(MASK).alias("active_days")
        )
        for kind, df in masks.items()
    ]
    per_kind = Window.partitionBy("entity_kind")
    return (
        union_by_name(*active_day_dfs)
        .groupBy("entity_kind", "active_days")
        .agg(
            F.count("*").alias("compact_rows"), F.sum("active_days").alias("daily_rows")
        )
        .withColumn(
            "row_reduction",
            F.sum("daily_rows").over(per_kind) / F.sum("compact_rows").over(per_kind),
        )
    )
