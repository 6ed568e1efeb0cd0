"""Repair the entity-months of stored fact tables that are out of sync with the raw table.

Repairs are stateless. Each run detects stale data by comparing the three tables, so if a run is interrupted
after repairing the daily table, the next one still finds the compact table stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import month_of
from monthfold.functions.sql import all_of, any_of, all_not_null, union_by_name
from monthfold.operators import audit
from monthfold.operators.pack import compact_daily, get_null_policy
from monthfold.operators.revise import with_null_metadata
from monthfold.sources.folders import materialize, set_aside
from monthfold.sources.tables import Table
from monthfold.spec import MONTH, FactSpec

ACTION_COLUMN = "repair_action"


def repair_facts(
    raw: DataFrame, daily: Table, compact: Table, spec: FactSpec
) -> DataFrame:
    """Rebuild only the entity-months where either fact table disagrees with the raw events.

    ``spec`` must include every array in the compact table; the daily table may lack some. Raw events are read once.
    Returns the keys of the rebuilt months with their ``repair_action``: ``inserted``, ``deleted`` or ``updated``.
    ``in_compact`` is false for months that existed only in the daily table.
    """
    stored_daily = daily.recover().read()
    if get_null_policy(compact.recover().schema()) != "blank":
        raise ValueError(
            f"{compact.name} leaves out or keeps events without a key, unlike a rebuilt table"
        )
    shared_spec = spec.only(
        *(
            measure.name
            for measure in spec.measures
            if measure.daily in stored_daily.columns
        )
    )

    def join_on_entity_month(df: DataFrame, months: DataFrame, how: str) -> DataFrame:
        stale_keys = months.select(F.struct(*spec.row_keys).alias("_stale"))
        join_keys = {key: F.col(key) for key in spec.keys} | {
            MONTH: F.col(MONTH).cast("date")
        }
        return df.join(
            stale_keys,
            all_of(
                value.eqNullSafe(F.col("_stale")[key])
                for key, value in join_keys.items()
            ),
            how,
        )

    with set_aside(audit.compute_expected_daily(raw, spec)) as expected_daily:
        stale_months = materialize(
            _find_stale_months(
                compact.read(), stored_daily, expected_daily, shared_spec
            )
        )
        rebuilt = join_on_entity_month(expected_daily, stale_months, "semi")

        def replace_daily_rows(stored: DataFrame, months: DataFrame) -> DataFrame:
            return union_by_name(
                join_on_entity_month(stored, months, "anti"),
                rebuilt.select(stored.columns),
            )

        def replace_compact_rows(stored: DataFrame, months: DataFrame) -> DataFrame:
            return join_on_entity_month(stored, months, "anti").unionByName(
                with_null_metadata(compact_daily(rebuilt, spec), stored, spec)
            )

        daily.merge(
            stale_months.withColumn(spec.date, F.col(MONTH)),
            replace_daily_rows,
            keys=spec.keys,
        )
        compact.merge(stale_months, replace_compact_rows, keys=spec.row_keys)
    return stale_months


def _find_stale_months(
    compact: DataFrame, daily: DataFrame, expected_daily: DataFrame, spec: FactSpec
) -> DataFrame:
    in_raw, in_daily, in_compact = (
        F.isnotnull(f"{side}_{spec.count.label}") for side in audit.COMPARED_TABLES
    )
    is_consistent = (
        in_raw
        & in_daily
        & (in_compact == all_not_null(*spec.keys, spec.date))
        & ~F.col("differs")
    )
    comparison = audit.compare_days(compact, daily, expected_daily, spec)
    is_malformed = any_of(audit.layout_violations(spec).values())
    checks = union_by_name(
        comparison.select(
            *spec.keys,
            month_of(spec.date).alias(MONTH),
            (~is_consistent).alias("_wrong"),
            in_raw.alias("_raw"),
        ),
        compact.select(
            *spec.row_keys, is_malformed.alias("_wrong"), F.lit(1).alias("_row")
        ),
    )
    row_count = F.count("_row")
    has_events = F.count_if("_raw") > 0
    action = (
        F.when(~has_events, "deleted")
        .when(row_count == 0, "inserted")
        .when((row_count > 1) | F.bool_or("_wrong"), "updated")
    )
    months = checks.groupBy(spec.row_keys).agg(
        action.alias(ACTION_COLUMN), (has_events | (row_count > 0)).alias("in_compact")
    )
    return months.filter(F.isnotnull(ACTION_COLUMN))
