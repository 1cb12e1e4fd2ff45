"""Small tables derived from a large source table and refreshed incrementally from its changed partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from barwarden.storage.folders import Folder
from barwarden.storage.layout import ALL_TIME, Layout, Partition
from barwarden.storage.tables import TableState, KeyedTable


@dataclass(frozen=True)
class SourceChange:
    """The rewritten source ``partitions``, their ``rows``, and the previously derived rows now ``outdated``."""

    partitions: Sequence[Partition]
    rows: DataFrame
    outdated: DataFrame


@dataclass(frozen=True)
class DerivedTable:
    """A table that shares its source's buckets and, if its ``layout`` has a time column, its periods.

    The processed version of each source partition is committed in the same write as the rows, so it does not matter
    which job changed the source or whether a job failed between writing the two tables. If the source's grain or
    bucket count changes, the table is treated as empty and rebuilt.
    """

    source: TableState
    folder: Folder
    layout: Layout

    def refresh(
        self,
        derive: Callable[[SourceChange], DataFrame],
        buckets: Collection[int] | None = None,
    ) -> None:
        """Replace stale rows with the result of ``derive`` on the source change, optionally limited to ``buckets``."""
        source, state = self.source, self._contents()
        changed_partitions = sorted(
            partition
            for partition in source.homes.keys() | state.derived_from.keys()
            if source.homes.get(partition, "") != state.derived_from.get(partition)
            and (buckets is None or partition.bucket in buckets)
        )
        if not changed_partitions:
            return
        stale_partitions = sorted(
            {
                p if self.layout.time_column else p._replace(period=ALL_TIME)
                for p in changed_partitions
            }
        )
        derived_df = derive(
            SourceChange(
                changed_partitions,
                source.scan(changed_partitions),
                state.scan(stale_partitions),
            )
        )
        source_versions = {
            **state.derived_from,
            **{p: source.homes.get(p, "") for p in changed_partitions},
        }
        self._table.rewrite(
            replace(state, derived_from=source_versions), derived_df, stale_partitions
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the rows as of the last refresh."""
        state = self._contents()
        return state.scan(state.partitions(buckets=buckets))

    def up_to_date(self) -> tuple[TableState, set[Partition]]:
        """Return the table state as of the last refresh and the source partitions unchanged since then."""
        state = self._contents()
        return state, {
            partition
            for partition, _ in self.source.homes.items() & state.derived_from.items()
        }

    def _contents(self) -> TableState:
        state = self._table.contents()
        layout = self._table.layout
        layout_matches = (state.layout.grain, state.layout.buckets) == (
            layout.grain,
            layout.buckets,
        )
        return (
            state
            if layout_matches
            else replace(state, layout=layout, homes={}, derived_from={})
        )

    @property
    def _table(self) -> KeyedTable:
        layout = replace(
            self.layout,
            grain=self.source.layout.grain,
            buckets=self.source.layout.buckets,
        )
        return KeyedTable(self.folder.spark, self.folder.path, layout)
