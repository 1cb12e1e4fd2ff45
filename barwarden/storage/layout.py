"""Partitioning for keyed tables: by period, then by a hash bucket of the ticker.

A write rewrites every partition it touches. Partitioning by period avoids rewriting history when a new day is added,
and bucketing avoids rewriting all tickers when one ticker's history is restated.
"""

import math
from dataclasses import dataclass
from datetime import date
from enum import StrEnum, auto
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwarden.schemas import BARS, KEY

TICKER_BUCKETS = 8
# The single period value used by tables with no time column.
ALL_TIME = "all"

_ROWS_PER_TASK = 1_000_000
_MAX_FILES_PER_TASK = 16


class Grain(StrEnum):
    """The time granularity of a partition. Use a finer grain for larger tables."""

    YEAR = auto()
    MONTH = auto()
    DAY = auto()

    def start_of(self, day: date) -> date:
        """Return the first day of the period containing ``day``."""
        return {
            Grain.YEAR: day.replace(month=1, day=1),
            Grain.MONTH: day.replace(day=1),
            Grain.DAY: day,
        }[self]

    def starts(self, day: Column) -> Column:
        """Truncate a date column to the start of its period. Column equivalent of ``start_of``."""
        return day if self == Grain.DAY else F.trunc(day, self.value)

    def count(self, first: date, last: date) -> int:
        """Return the number of periods spanned by ``first`` through ``last``, inclusive."""
        years = last.year - first.year
        months = 12 * years + last.month - first.month
        return {Grain.YEAR: years, Grain.MONTH: months, Grain.DAY: (last - first).days}[
            self
        ] + 1


class BatchSize(NamedTuple):
    """Approximate row and period counts for a batch. These affect task and file counts, never results."""

    n_rows: int
    n_periods: int


class Partition(NamedTuple):
    """One bucket of one period. A period is identified by its start date."""

    period: str
    bucket: int = 0

    @classmethod
    def parse(cls, name: str) -> Self:
        """Parse ``2024-01-01/3`` or a Hive-style path like ``period=2024-01-01/bucket=3``. The bucket is optional."""
        period, *bucket = (segment.rpartition("=")[2] for segment in name.split("/"))
        return cls(period, *map(int, bucket))

    @property
    def name(self) -> str:
        """The ``period/bucket`` form accepted by ``parse``."""
        return f"{self.period}/{self.bucket}"


@dataclass(frozen=True)
class Layout:
    """A table's schema, primary key, time partitioning (a key column and grain) and ticker bucket count."""

    schema: StructType
    key: tuple[str, ...] = KEY
    time_column: str | None = "date"
    grain: Grain = Grain.MONTH
    buckets: int = 1

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError("a table needs at least one bucket")
        if self.time_column not in (*self.key, None) or (
            self.buckets > 1 and "ticker" not in self.key
        ):
            raise ValueError(
                "only key columns may decide the partition, or a key could lie in two of them"
            )

    @property
    def levels(self) -> tuple[str, ...]:
        """The partition columns. ``bucket`` is omitted for single-bucket tables."""
        return Partition._fields[: 1 + (self.buckets > 1)]

    def period(self) -> Column:
        """Return an expression for each row's ``period`` partition value."""
        if self.time_column is None:
            return F.lit(ALL_TIME)
        return self.grain.starts(F.col(self.time_column).cast("date")).cast("string")

    def bucket(self) -> Column:
        """Return an expression for each row's bucket number."""
        return F.expr(
            f"pmod(hash(ticker), {self.buckets:d})" if self.buckets > 1 else "0"
        )

    def typed(self, rows: DataFrame, *extra_columns: Column) -> DataFrame:
        """Cast ``rows`` to the table schema, filling missing columns with nulls, and append ``extra_columns``."""
        input_columns = set(rows.columns)
        cast_exprs = (
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
            for field in self.schema
        )
        return rows.select(*map(F.expr, cast_exprs), *extra_columns)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns to rows already cast by ``typed``."""
        return rows.withColumns(
            dict(zip(self.levels, (self.period(), self.bucket()), strict=False))
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance on them to limit small files. Spark splits large partitions."""
        return self.placed(rows).hint("rebalance", *self.levels)

    def dealt(self, rows: DataFrame, size: BatchSize) -> DataFrame:
        """Repartition by ticker so that one shuffle serves both per-ticker window functions and the write.

        Spark shuffles with the same hash used for bucketing, so any multiple of the bucket count gives each task
        complete tickers from a single bucket.
        """
        return rows.repartition(self.buckets * self._tasks_per_bucket(size), "ticker")

    def placed_as_dealt(self, rows: DataFrame, size: BatchSize) -> DataFrame:
        """Add the partition columns to the output of ``dealt``, rebalancing only to avoid many small files."""
        has_few_files = (
            self._tasks_per_bucket(size) == 1 or size.n_periods <= _MAX_FILES_PER_TASK
        )
        return self.placed(rows) if has_few_files else self.gathered(rows)

    def size_aggregates(self) -> dict[str, Column]:
        """Return the aggregate expressions that compute a ``BatchSize``."""
        return {
            "n_rows": F.count("*"),
            "n_periods": F.approx_count_distinct(self.grain.starts(F.col("date"))),
        }

    def folder_of(self, partition: Partition) -> str:
        """Return the partition's path relative to a version folder."""
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.levels, partition, strict=False)
        )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions that the keys in ``rows`` map to."""
        return [
            Partition(*row)
            for row in rows.select(self.period(), self.bucket())
            .dropna()
            .distinct()
            .collect()
        ]

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the buckets that the tickers in ``rows`` hash to."""
        return (
            {bucket for (bucket,) in rows.select(self.bucket()).distinct().collect()}
            if self.buckets > 1
            else {0}
        )

    def _tasks_per_bucket(self, size: BatchSize) -> int:
        """Return the task count per bucket. Tasks sort in memory, so schemas wider than ``BARS`` get more tasks."""
        width_factor = max(len(self.schema) / len(BARS), 1)
        return max(
            math.ceil(size.n_rows * width_factor / (self.buckets * _ROWS_PER_TASK)), 1
        )
