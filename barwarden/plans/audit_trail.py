"""An append-only audit table with one row per run: status, counts, error and durations."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

from barwarden.clock import Clock
from barwarden.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from barwarden.session import literal_frame
from barwarden.storage.folders import Folder

logger = logging.getLogger(__name__)

RUN_COUNT_COLUMNS = (
    "tickers_requested",
    "tickers_loaded",
    "rows_loaded",
    "tickers_passed",
)
DELIVERY_COUNT_COLUMNS = (
    "rows_received",
    "rows_skipped",
    "dupes_removed",
    "rows_inserted",
    "rows_replaced",
    "table_rows",
)

AUDIT_TRAIL_SCHEMA = build_schema(
    run_no=LONG,
    job=STRING,
    delivery_id=LONG,
    as_of=DATE,
    started_at=TIMESTAMP,
    status=STRING,
    **dict.fromkeys((*RUN_COUNT_COLUMNS, *DELIVERY_COUNT_COLUMNS), LONG),
    error=STRING,
    seconds=DOUBLE,
    stage_seconds=MapType(STRING, DOUBLE),
)


@dataclass
class RunRecord:
    """State and metrics of a single run. For batched runs, ``share`` is this run's fraction of the elapsed time."""

    job: str
    clock: Clock
    delivery_id: int | None = None
    counts: dict[str, int] = field(default_factory=dict)
    stage_seconds: dict[str, float] = field(default_factory=dict)
    error: Exception | None = None
    started: float = field(default_factory=time.monotonic)
    share: float = 1

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Time a stage, whether or not it succeeds."""
        start_time = time.monotonic()
        try:
            yield
        finally:
            self.stage_seconds[name] = time.monotonic() - start_time

    def as_row(self) -> dict[str, object]:
        """Return the run's audit row. A failed run has an error instead of counts."""
        if self.error is None:
            outcome = {"status": "ok", **self.counts}
        else:
            outcome = {
                "status": "failed",
                "error": f"{type(self.error).__name__}: {self.error}",
            }
        return {
            "job": self.job,
            "delivery_id": self.delivery_id,
            "as_of": self.clock.as_of,
            "started_at": self.clock.now,
            "seconds": (time.monotonic() - self.started) * self.share,
            "stage_seconds": self.stage_seconds,
            **outcome,
        }


@dataclass(frozen=True)
class AuditTrail:
    """A Parquet-backed audit table to which each run appends one row."""

    folder: Folder

    def read(self) -> DataFrame:
        """Read all recorded runs. Run numbers start at 1."""
        spark = self.folder.spark
        if not self.folder.exists():
            return literal_frame(spark, [], AUDIT_TRAIL_SCHEMA)
        return spark.read.schema(AUDIT_TRAIL_SCHEMA).parquet(self.folder.path)

    def append(self, runs: Sequence[RunRecord]) -> None:
        """Append finished runs, assigning the next sequential run numbers."""
        rows = [run.as_row() for run in runs]
        (last_run_no,) = (
            self.read().selectExpr("coalesce(max(run_no), 0)").first()
            if self.folder.exists()
            else (0,)
        )
        numbered_rows = [
            {"run_no": run_no, **row}
            for run_no, row in enumerate(rows, last_run_no + 1)
        ]
        literal_frame(
            self.folder.spark, numbered_rows, AUDIT_TRAIL_SCHEMA
        ).write.parquet(self.folder.path, "append")
        for row in numbered_rows:
            logger.info(
                "run %(run_no)s (%(job)s, %(as_of)s): %(status)s after %(seconds).1f s",
                row,
            )

    @contextmanager
    def recording(self, job: str, clock: Clock) -> Iterator[RunRecord]:
        """Record the enclosed block as a run. Exceptions are recorded and then re-raised."""
        run = RunRecord(job, clock)
        try:
            yield run
        except Exception as error:
            run.error = error
            try:
                self.append([run])
            except Exception:
                logger.exception("the failure of %s could not be recorded", job)
            raise
        self.append([run])
