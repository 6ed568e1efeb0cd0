"""Fact table specifications: entity keys, event time column and additive metrics."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

SLOTS = 31
MONTH = "activity_month"
SLOT = "reverse_day_index"
FLAGS = "activity_flags_array"
MASK = "activity_mask"
ACTIVITY_YEAR = "activity_year"
YEAR = "year"


@dataclass(frozen=True)
class Metric:
    """An additive metric and its column name in each table.

    Attributes:
        name: the column name in expanded daily rows and in reports.
        source: the raw column to sum, or None to count rows.
        daily: the column name in the daily fact table.
        array: the column name in the compact fact table.
        dtype: the SQL type of an array element.
        label: the short name used in derived columns, such as ``trips`` in ``peak_trips``.
    """

    name: str
    source: str | None
    daily: str
    array: str
    dtype: str
    label: str

    @classmethod
    def count(cls, name: str, array: str, label: str) -> Metric:
        """Create a metric that counts raw rows."""
        return cls(name, None, name, array, "bigint", label)

    @classmethod
    def sum(
        cls,
        name: str,
        array: str,
        dtype: str = "double",
        source: str | None = None,
        label: str | None = None,
    ) -> Metric:
        """Create a metric that sums the raw column ``source``, which defaults to ``name``."""
        source = source or name
        return cls(name, source, f"total_{source}", array, dtype, label or name)

    @property
    def is_integral(self) -> bool:
        return self.dtype in ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class FactSpec:
    """Specification for aggregating raw events into daily and compact fact tables.

    Attributes:
        entity: the entity name used in derived columns, such as ``vendor`` in ``vendor_count``.
        keys: the raw columns that identify an entity.
        time: the raw date or timestamp column. Zoned timestamps are converted to dates in the session time zone.
        count: the metric that counts events. A day is active if its count is positive.
        measures: the summed metrics.
        date: the name of the date column in daily rows.
        flags: whether compact rows include an array of 0/1 activity flags.
    """

    entity: str
    keys: tuple[str, ...]
    time: str
    count: Metric
    measures: tuple[Metric, ...] = ()
    date: str = "activity_date"
    flags: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a non-empty tuple of column names")
        for names in (self.columns, [metric.name for metric in self.metrics]):
            if len(set(names)) != len(names):
                raise ValueError(f"a name is used twice in {names}")

    @property
    def key(self) -> str:
        """The single key column, for operators that do not support composite keys."""
        if len(self.keys) != 1:
            raise ValueError(f"expected a single key column, got {self.keys}")
        return self.keys[0]

    @property
    def metrics(self) -> tuple[Metric, ...]:
        return (self.count, *self.measures)

    @property
    def row_keys(self) -> list[str]:
        """The columns that identify a compact row."""
        return [*self.keys, MONTH]

    @property
    def arrays(self) -> list[str]:
        return [metric.array for metric in self.metrics]

    @property
    def columns(self) -> list[str]:
        """All columns of a compact row, in order."""
        return [*self.row_keys, *([FLAGS] if self.flags else []), *self.arrays]

    @property
    def sources(self) -> list[str]:
        """The raw columns required to build the fact tables."""
        return list(
            dict.fromkeys(
                [*self.keys, self.time, *(metric.source for metric in self.measures)]
            )
        )

    def metric(self, name: str | None = None) -> Metric:
        """Look up a metric by name, or return the count metric if no name is given."""
        metrics_by_name = {metric.name: metric for metric in self.metrics}
        if name is not None and name not in metrics_by_name:
            raise ValueError(
                f"unknown metric {name!r}; choose from {list(metrics_by_name)}"
            )
        return metrics_by_name.get(name, self.count)

    def only(self, *names: str) -> FactSpec:
        """Return a copy with only the count and the named measures, so that no others are read or packed."""
        return replace(
            self,
            measures=tuple(
                self.metric(name) for name in names if name != self.count.name
            ),
        )

    def within(self, columns: Collection[str]) -> FactSpec:
        """Return a copy with only the measures whose array columns appear in ``columns``."""
        return self.only(
            *(measure.name for measure in self.measures if measure.array in columns)
        )

    def plus(self, measure: Metric) -> FactSpec:
        return replace(self, measures=(*self.measures, measure))

    def per(self, entity: str, *keys: str) -> FactSpec:
        """Return a copy that aggregates the same metrics by a different entity."""
        return replace(self, entity=entity, keys=keys)

    def reading(self, column_mapping: Mapping[str, str]) -> FactSpec:
        """Return a copy with its raw source columns renamed according to ``column_mapping``."""

        def map_column(name: str) -> str:
            return column_mapping.get(name, name)

        measures = tuple(
            Metric.sum(m.name, m.array, m.dtype, map_column(m.source), m.label)
            for m in self.measures
        )
        return replace(
            self,
            keys=tuple(map(map_column, self.keys)),
            time=map_column(self.time),
            measures=measures,
        )

    def without_flags(self) -> FactSpec:
        return replace(self, flags=False)
