"""Spark session utilities."""

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("barwarden").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Together, these two settings allow the codegen cache to be reused across micro-batches and restarts.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session without overriding any that are already set.

    The settings are visible to other threads sharing the session, so only use ones that do not affect results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value() -> None:
    """Pickle the library's Python functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame by embedding ``rows`` as a literal in the query plan. Missing fields are null.

    Unlike ``createDataFrame`` this starts no Python workers, and the optimizer knows that the result is small.
    """
    rows_json = F.lit(json.dumps(list(rows), default=lambda value: value.isoformat()))
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, ArrayType(schema), {"mode": "FAILFAST"}))
    )
    return df if rows else df.limit(0)
