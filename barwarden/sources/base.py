"""What a daily run needs from a source of bars."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from barwarden.clock import DateRange
from barwarden.profiles import RetryPolicy


@dataclass(frozen=True)
class Extract:
    """Raw bars in the arrival order ``ingest_seq``.

    ``statuses`` say how each request ended, if the source asks ticker by ticker. ``rejects`` are the records and files
    that could not be read, if there were any. ``n_bars`` is a rough size, if the source knows one without a job.
    """

    bars: DataFrame
    statuses: DataFrame | None = None
    rejects: DataFrame | None = None
    n_bars: int | None = None


class BarSource(Protocol):
    """Anything that can deliver the raw bars of a universe for a range of dates, each spanning ``interval``."""

    interval: str

    def extract(
        self, universe: DataFrame, dates: DateRange, retry: RetryPolicy
    ) -> Extract:
        """The bars within ``dates`` of at least the universe's tickers.

        Jobs drop other tickers after deduplicating, when an often repeated ticker can no longer swamp the join.
        """
