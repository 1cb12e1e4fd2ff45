"""Metrics that Spark collects during a write, avoiding a second scan of the data."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class WriteMetrics:
    """Named aggregates (SQL expressions or Columns) observed during one write. Each result must be bounded in size."""

    def __init__(self, **aggregates: str | Column) -> None:
        self._observation = Observation()
        self._aggregates = [
            (F.expr(aggregate) if isinstance(aggregate, str) else aggregate).alias(name)
            for name, aggregate in aggregates.items()
        ]

    def watching(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. The result must be written once, with no further shuffle.

        Spark counts each task in a job's final stage once, but double-counts tasks in earlier stages that are rerun
        after an executor is lost.
        """
        return df.observe(self._observation, *self._aggregates)

    def figures(self) -> dict[str, Any]:
        """Return the metric values by name once the write has completed."""
        return self._observation.get
