"""Sessionization: group an entity's events into sessions separated by an inactivity gap.

The data can be heavily skewed (one crawler can send a third of all events), so raw events are never sorted per
entity. They are first pre-aggregated to one span per entity and tumbling window. Each window is as long as the
gap, so it cannot contain a session break. Only the spans are sorted: at most 48 per entity per day for a 30-minute gap.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.dates import day_of
from monthfold.operators.pack import compact_daily
from monthfold.operators.rollup import filter_attributable_events
from monthfold.spec import FactSpec, Metric

SESSION_START = "session_start"
SESSION_END = "session_end"
HIT_COUNT = "hit_count"
SESSION_COUNT_METRIC = Metric.sum(
    "session_count", "daily_session_counts_array", dtype="bigint"
)
DEFAULT_GAP = timedelta(minutes=30)


def build_event_spans(
    events: DataFrame, spec: FactSpec, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Build partial sessions: the first timestamp, last timestamp and event count per entity and tumbling window."""
    window_start = F.window(
        spec.time, f"{gap // timedelta(microseconds=1)} microseconds"
    )["start"]
    return (
        events.withColumn("_stretch", window_start)
        .groupBy(*spec.keys, "_stretch")
        .agg(
            F.min(spec.time).alias(SESSION_START),
            F.max(spec.time).alias(SESSION_END),
            F.count("*").alias(HIT_COUNT),
        )
        .drop("_stretch")
    )


def _is_session_start(spec: FactSpec, gap: timedelta) -> Column:
    """Return true for a span that starts more than ``gap`` after all earlier spans of its entity have ended."""
    preceding_window = (
        Window.partitionBy(*spec.keys)
        .orderBy(SESSION_START, SESSION_END)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    session_expiry = F.max(SESSION_END).over(preceding_window) + F.make_dt_interval(
        secs=F.lit(gap.total_seconds())
    )
    return F.coalesce(F.col(SESSION_START) > session_expiry, F.lit(True))


def merge_spans(
    spans: DataFrame, spec: FactSpec, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Merge spans that overlap or are within ``gap`` of each other into sessions.

    Sessions are also valid input spans, so stored sessions can be merged with the spans of late-arriving events.
    """
    entity_window = Window.partitionBy(*spec.keys).orderBy(SESSION_START, SESSION_END)
    return (
        spans.withColumn("_opens", _is_session_start(spec, gap))
        .withColumn("_session", F.count_if("_opens").over(entity_window))
        .groupBy(*spec.keys, "_session")
        .agg(
            F.min(SESSION_START).alias(SESSION_START),
            F.max(SESSION_END).alias(SESSION_END),
            F.sum(HIT_COUNT).alias(HIT_COUNT),
        )
        .select(
            *spec.keys,
            SESSION_START,
            SESSION_END,
            day_of(SESSION_START).alias("session_date"),
            HIT_COUNT,
        )
    )


def compact_sessions(
    events: DataFrame, spec: FactSpec, user: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Build compact rows of daily event and user session counts per entity. Sessions count toward their start date.

    Events with a null user are included in the event count but do not form sessions.
    """
    user_spec = spec.per(spec.entity, *spec.keys, user)
    dated_events = filter_attributable_events(events, spec).withColumn(
        spec.date, day_of(spec.time)
    )
    spans = build_event_spans(
        dated_events, user_spec.per(spec.entity, *user_spec.keys, spec.date), gap
    )
    daily = (
        spans.withColumn(
            "_opens", F.col(user).isNotNull() & _is_session_start(user_spec, gap)
        )
        .groupBy(*spec.keys, spec.date)
        .agg(
            F.sum(HIT_COUNT).alias(spec.count.daily),
            F.count_if("_opens").alias(SESSION_COUNT_METRIC.daily),
        )
    )
    return compact_daily(daily, replace(spec, measures=(SESSION_COUNT_METRIC,)), "drop")
