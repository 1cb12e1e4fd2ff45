"""Keyed tables stored as plain Parquet directories, with an atomic upsert.

Parquet has no MERGE, and overwriting partitions in place loses rows if the job fails between the delete and the
rename. Each write therefore puts the affected partitions in a new version directory and records the location of all
other partitions alongside the schema. Operations use only the latest published version, however many exist::

    bars/v000000001-5e0c11aa/period=2024-01-01/bucket=0/    current
    bars/v000000001-5e0c11aa/period=2024-01-01/bucket=1/    superseded
    bars/v000000002-9b27d4f0/period=2024-01-01/bucket=1/    current

Files are never modified in place or deleted. ``obsolete_folders`` lists what a retention job can remove. Each table
supports one writer at a time.
"""

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwarden.operators.joins import MAX_BROADCAST_ROWS, anti_join_scan
from barwarden.schemas import BARS, STRING, UNIVERSE, build_schema, extend_schema
from barwarden.session import default_settings, literal_frame
from barwarden.storage.folders import (
    StagedVersion,
    Folder,
    is_published,
    get_latest_version,
)
from barwarden.storage.layout import TICKER_BUCKETS, BatchSize, Grain, Layout, Partition
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import COMPRESSION_CODEC

_LAYOUT_FILE = "_layout.json"
# Sorting a bar takes over ten times its on-disk size, so Spark's default splits would spill. These splits are an eighth
# of the default size (about a million bars) and still pack the same number of small files.
_SORT_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}


@dataclass(frozen=True)
class TableState:
    """A table snapshot, where ``homes`` maps each partition to the version directory that contains it.

    Reads return the ``columns`` the table was opened with. ``derived_from`` is used by ``storage.derived``.
    """

    root: Folder
    version: str | None
    layout: Layout
    columns: StructType
    homes: Mapping[Partition, str] = field(default_factory=dict)
    derived_from: Mapping[Partition, str] = field(default_factory=dict)

    def partitions(
        self,
        since: date | None = None,
        before: date | None = None,
        buckets: Collection[int] | None = None,
    ) -> list[Partition]:
        """Return the partitions in ``buckets`` that overlap the date range ``[since, before)``."""
        return sorted(
            partition
            for partition in self.homes
            if (
                since is None
                or partition.period >= self.layout.grain.start_of(since).isoformat()
            )
            and (before is None or partition.period < before.isoformat())
            and (buckets is None or partition.bucket in buckets)
        )

    def folder(self, partition: Partition) -> Folder:
        """Return the directory containing the partition's files."""
        return self.root / self.homes[partition] / self.layout.folder_of(partition)

    def scan(
        self, partitions: Iterable[Partition], columns: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions, skipping missing ones. No other partition is listed or opened."""
        spark = self.root.spark
        schema = columns or self.columns
        paths = [
            self.folder(partition).path
            for partition in partitions
            if partition in self.homes
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else literal_frame(spark, [], schema)
        )


@dataclass(frozen=True)
class UpsertResult:
    """The batch written by an upsert, available for reporting without recomputation."""

    rows: DataFrame
    n_rows: int
    partitions: Sequence[Partition]


class KeyedTable:
    """A table with at most one row per key.

    An existing table keeps its grain, bucket count and columns regardless of the layout it is opened with. Columns
    that exist only in the given layout are added by the next write and are null in older rows.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self.layout = layout or Layout(BARS, buckets=TICKER_BUCKETS)
        self._dealt_size: BatchSize | None = None

    def version(self) -> str | None:
        """Return the current version, which changes with every write, or None if the table does not exist."""
        version = get_latest_version(self._root)
        return (
            version
            if version and (self._root / version / _LAYOUT_FILE).exists()
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(StagedVersion(self._root, None), self._nothing(), [])

    def contents(self) -> TableState:
        """Return the current snapshot, which gives consistent reads regardless of concurrent writes."""
        version = get_latest_version(self._root)
        if version is None:
            return self._nothing()
        metadata = json.loads((self._root / version).read_text(_LAYOUT_FILE))
        schema = extend_schema(
            StructType.fromJson(metadata["schema"]), self.layout.schema
        )
        layout = replace(
            self.layout,
            schema=schema,
            grain=Grain(metadata["grain"]),
            buckets=metadata.get("buckets", 1),
        )
        partition_versions = (
            _deserialize_versions(metadata["homes"])
            if "homes" in metadata
            else self._search_homes()
        )
        derived_from = _deserialize_versions(metadata.get("derived_from", {}))
        return TableState(
            self._root,
            version,
            layout,
            self.layout.schema,
            partition_versions,
            derived_from,
        )

    def periods(self) -> list[str]:
        """Return the table's period names in sorted order."""
        return sorted({partition.period for partition in self.contents().homes})

    def read(
        self,
        since: date | None = None,
        before: date | None = None,
        tickers: Sequence[str] | DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot; later writes are not visible in the result.

        Date bounds prune periods. ``tickers``, a short list or a DataFrame with a ticker column, prunes buckets.
        """
        snapshot = self.contents()
        if isinstance(tickers, DataFrame):
            rows = snapshot.scan(
                snapshot.partitions(since, before, snapshot.layout.buckets_of(tickers))
            )
            rows = rows.join(tickers, "ticker", "left_semi")
        elif tickers is not None:
            tickers_df = literal_frame(
                self.spark, [{"ticker": ticker} for ticker in tickers], UNIVERSE
            )
            rows = snapshot.scan(
                snapshot.partitions(
                    since, before, snapshot.layout.buckets_of(tickers_df)
                )
            )
            rows = rows.where(F.col("ticker").isin(list(tickers)))
        else:
            rows = snapshot.scan(snapshot.partitions(since, before))
        date_expr = f"CAST({self.layout.time_column} AS DATE)"
        predicates = [
            f"{date_expr} {op} DATE '{bound}'"
            for op, bound in ((">=", since), ("<", before))
            if bound
        ]
        return rows.where(" AND ".join(predicates)) if predicates else rows

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the given periods, skipping missing ones."""
        snapshot = self.contents()
        return snapshot.scan(
            partition for partition in snapshot.homes if partition.period in periods
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that could contain the keys in ``rows``."""
        snapshot = self.contents()
        return snapshot.scan(
            snapshot.layout.partitions_of(rows) if snapshot.homes else []
        )

    def upsert(
        self, rows: DataFrame, notes: Sequence[str] = (), order: str | None = None
    ) -> UpsertResult:
        """Insert new keys and replace the entire row for existing keys. Rows with a null key column are dropped.

        Duplicate keys keep the row with the highest ``order`` or, if none is given, the row that ``rows.collect()``
        would return last. Pass ``order`` if the rows have been shuffled or come from multiple files.

        ``notes`` lists extra columns of ``rows`` to pass through to the result without adding them to the table schema.
        """
        with self.upserting(rows, notes, order) as batch:
            return batch

    def for_dealt(self, size: BatchSize) -> Self:
        """Return a handle for upserting rows that are already deduplicated and repartitioned by ``Layout.dealt``.

        The rows are written from their current Spark partitions, skipping the deduplication shuffle.
        """
        table = copy(self)
        table._dealt_size = size
        return table

    def upsert_histories(self, bars: DataFrame) -> UpsertResult:
        """Upsert with one shuffle instead of two, for bars that are cheap to count and have few duplicate keys."""
        layout = self.contents().layout
        size = BatchSize(*bars.agg(*layout.size_aggregates().values()).first())
        repartitioned_df = layout.dealt(
            layout.typed(bars, F.monotonically_increasing_id().alias("_position")), size
        )
        return self.for_dealt(size).upsert(
            _deduplicate_by_key(repartitioned_df, layout, "_position")
        )

    @contextmanager
    def upserting(
        self, rows: DataFrame, notes: Sequence[str] = (), order: str | None = None
    ) -> Iterator[UpsertResult]:
        """Stage an ``upsert``, yield the written batch, and publish it only if the ``with`` block succeeds.

        The batch is computed once and written directly to the new version. Existing rows in the affected partitions
        are then copied over, excluding keys present in the batch.
        """
        snapshot = self.contents()
        metrics = WriteMetrics(n_rows="count(*)")
        staged = StagedVersion(self._root, snapshot.version)
        columns = extend_schema(
            snapshot.layout.schema, StructType([rows.schema[name] for name in notes])
        )
        batch_layout = replace(snapshot.layout, schema=columns)
        self.write_files(
            metrics.watching(self._arranged(rows, batch_layout, order)),
            staged.folder,
            batch_layout,
        )
        written = _list_written_partitions(staged.folder, batch_layout)
        upserted_df = replace(snapshot, homes=dict.fromkeys(written, staged.name)).scan(
            written, columns
        )
        batch = UpsertResult(upserted_df, metrics.figures()["n_rows"], written)
        if snapshot.homes.keys() & written:
            self.write_files(
                _get_unmatched_stored_rows(snapshot, batch),
                staged.folder,
                snapshot.layout,
            )
        yield batch
        if written or snapshot.version is None:
            self._publish(staged, snapshot, written)

    def remove(self, keys: DataFrame, substitutes: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert any ``substitutes`` for those keys in the same write."""
        snapshot = self.contents()
        layout = snapshot.layout
        key_columns = list(snapshot.layout.key)
        if partitions := layout.partitions_of(keys):
            remaining_df = snapshot.scan(partitions, layout.schema).join(
                keys, key_columns, "left_anti"
            )
            replacements_df = _deduplicate_by_key(
                substitutes.join(keys, key_columns, "left_semi"), layout, None
            )
            self.rewrite(
                snapshot, remaining_df.unionByName(replacements_df), partitions
            )

    def replace_periods(self, rows: DataFrame, periods: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and all partitions of ``periods``, which may end up empty."""
        snapshot = self.contents()
        period_names = set(periods)
        self.rewrite(
            snapshot,
            rows,
            [
                partition
                for partition in snapshot.homes
                if partition.period in period_names
            ],
        )

    def rewrite(
        self, base: TableState, rows: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Publish a version on top of ``base``, overwriting ``partitions`` and the partitions present in ``rows``.

        Keys in ``rows`` must be unique. If the table has been written to since ``base``, it is left unchanged.
        """
        layout = base.layout
        staged = StagedVersion(self._root, base.version)
        df = layout.typed(rows)
        self.write_files(
            layout.gathered(df) if layout.buckets > 1 else layout.placed(df),
            staged.folder,
            layout,
        )
        written = _list_written_partitions(staged.folder, layout)
        emptied = sorted((base.homes.keys() & set(partitions)).difference(written))
        for partition in emptied:
            (staged.folder / layout.folder_of(partition)).write_text("_EMPTY", "")
        self._publish(staged, base, written + emptied)

    def write_files(self, rows: DataFrame, folder: Folder, layout: Layout) -> None:
        """Append rows with partition columns to a staged version, sorted by key for Parquet row group skipping."""
        sorted_df = rows.sortWithinPartitions(*layout.levels, *layout.key)
        with default_settings(rows.sparkSession, _SORT_SPLIT_SETTINGS):
            sorted_df.write.parquet(
                folder.path,
                "append",
                partitionBy=list(layout.levels),
                compression=COMPRESSION_CODEC,
            )

    def register(self, name: str) -> None:
        """Point the external catalog table ``name`` at the current partitions, for SQL-only clients.

        Call this after each write they should see. The catalog is updated one partition at a time. A catalog table
        that still has partitions from an earlier layout is rejected, since it would return duplicate rows.
        """
        snapshot = self.contents()
        partition_cols = snapshot.layout.levels
        ddl = extend_schema(
            snapshot.layout.schema,
            build_schema(**dict.fromkeys(partition_cols, STRING)),
        ).toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_quote_sql_string((self._root / 'catalog').uri())}"
        )
        registered = {
            folder for (folder,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if registered.difference(map(snapshot.layout.folder_of, snapshot.homes)):
            raise ValueError(
                f"{name} has other partitions than {self.location}; drop it or choose another name"
            )
        for partition in snapshot.homes:
            spec = ", ".join(
                f"{column} = '{value}'"
                for column, value in zip(partition_cols, partition, strict=False)
            )
            location = _quote_sql_string(snapshot.folder(partition).uri())
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION {location}"
            )
            self.spark.sql(
                f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {location}"
            )
        self.spark.catalog.refreshTable(name)

    def obsolete_folders(self) -> list[str]:
        """List superseded partitions and abandoned versions. Only reads started before the last write use them."""
        snapshot, obsolete = self.contents(), []
        layout = snapshot.layout
        active_versions = set(snapshot.homes.values())
        for (version,) in self._root.glob("v*"):
            folder = self._root / version
            if version in active_versions:
                superseded = (
                    p
                    for p in _list_written_partitions(folder, layout)
                    if snapshot.homes[p] != version
                )
                obsolete += [
                    (folder / layout.folder_of(partition)).path
                    for partition in superseded
                ]
            elif snapshot.version and version < snapshot.version:
                obsolete.append(folder.path)
        return obsolete

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.location)

    def _arranged(
        self, rows: DataFrame, layout: Layout, order: str | None
    ) -> DataFrame:
        if self._dealt_size is None:
            return layout.gathered(_deduplicate_by_key(rows, layout, order))
        return layout.placed_as_dealt(
            layout.typed(rows).dropna(subset=layout.key), self._dealt_size
        )

    def _nothing(self) -> TableState:
        return TableState(self._root, None, self.layout, self.layout.schema)

    def _search_homes(self) -> dict[Partition, str]:
        """Discover partition versions for a table last written by release 0.1, which did not record them."""
        matches = self._root.glob("v*/period=*")
        return {
            Partition.parse(name): version
            for version, name in matches
            if is_published(self._root / version)
        }

    @staticmethod
    def _publish(
        staged: StagedVersion, base: TableState, partitions: Sequence[Partition]
    ) -> None:
        metadata = {
            "grain": base.layout.grain,
            "buckets": base.layout.buckets,
            "schema": base.layout.schema.jsonValue(),
            "homes": _serialize_versions(
                {**base.homes, **dict.fromkeys(partitions, staged.name)}
            ),
            "derived_from": _serialize_versions(base.derived_from),
        }
        staged.folder.write_text(_LAYOUT_FILE, json.dumps(metadata))
        staged.publish()


def find_bars(spark: SparkSession, table: str) -> DataFrame | None:
    """Read bars from a catalog table, keyed table or plain Parquet path. Return None if ``table`` is not found."""
    if all(
        part.isidentifier() for part in table.split(".", 2)
    ) and spark.catalog.tableExists(table):
        return spark.table(table)
    keyed_table = KeyedTable(spark, table)
    if keyed_table.exists():
        return keyed_table.read()
    return spark.read.parquet(table) if Folder(spark, table).exists() else None


def _deduplicate_by_key(
    rows: DataFrame, layout: Layout, order: str | None
) -> DataFrame:
    """Keep the last row for each non-null key.

    Duplicates are pruned map-side, and no shuffle is needed if ``rows`` is already partitioned by a subset of the key.
    """
    order_col = F.expr(order) if order else F.monotonically_increasing_id()
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(layout.key)} ORDER BY _arrival DESC) AS _copy_no"
    valid_df = layout.typed(rows, order_col.alias("_arrival")).dropna(subset=layout.key)
    return (
        valid_df.selectExpr("*", row_number_expr)
        .where("_copy_no = 1")
        .drop("_arrival", "_copy_no")
    )


def _get_unmatched_stored_rows(snapshot: TableState, batch: UpsertResult) -> DataFrame:
    """Return the stored rows in the batch's partitions that it does not replace, avoiding a shuffle if possible."""
    layout = snapshot.layout
    key_columns = list(snapshot.layout.key)
    rows = snapshot.scan(batch.partitions, layout.schema)
    keys = batch.rows.select(*key_columns)
    if batch.n_rows <= MAX_BROADCAST_ROWS:
        return layout.placed(rows.join(F.broadcast(keys), key_columns, "left_anti"))
    if (unmatched_df := anti_join_scan(rows, keys)) is not None:
        return layout.placed(unmatched_df)
    return layout.gathered(rows.join(keys.hint("merge"), key_columns, "left_anti"))


def _list_written_partitions(version_folder: Folder, layout: Layout) -> list[Partition]:
    matches = version_folder.glob("/".join(f"{column}=*" for column in layout.levels))
    return [Partition.parse("/".join(path_parts)) for path_parts in matches]


def _serialize_versions(versions: Mapping[Partition, str]) -> dict[str, str]:
    return {partition.name: version for partition, version in versions.items()}


def _deserialize_versions(versions: Mapping[str, str]) -> dict[Partition, str]:
    return {Partition.parse(name): version for name, version in versions.items()}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
