"""Load files from a landing folder. Each file is cleaned independently, and later files take precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.clock import Clock
from barwarden.operators.cleaning import impute_missing_values, with_load_timestamp
from barwarden.operators.deduplication import (
    deduplicate_by_first_arrival,
    keep_last_packed,
)
from barwarden.operators.selection import filter_to_date_range, filter_to_universe
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import SHIPPED, Profile
from barwarden.schemas import KEY
from barwarden.sources.drops import get_accepted_bars, parse_lines, get_rejected_lines
from barwarden.storage.snapshots import Snapshot
from barwarden.storage.workspace import materialise

LANDING_ORDER = ("landed_at", "file_name")

_FILE_COLUMNS = ("file_name", "landed_at", "ticker")


def parse_and_materialize(files: DataFrame) -> DataFrame:
    """Parse lines and materialize them in shared storage for reuse. Only rejected lines retain their raw text."""
    lines = parse_lines(files).withColumn(
        "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
    )
    return materialise(lines, "lines")


def landed_bars(
    lines: DataFrame, universe: DataFrame, clock: Clock, profile: Profile = SHIPPED
) -> DataFrame:
    """Return the cleaned bar from the latest landed file for each key in the universe, breaking ties by file name."""
    deduplicated = deduplicate_by_first_arrival(
        filter_to_date_range(get_accepted_bars(lines), profile.dates(clock.as_of)),
        _FILE_COLUMNS,
        "line_no",
    )
    table_columns = [
        name for name in deduplicated.columns if name in profile.schema.names
    ]
    imputed = impute_missing_values(
        deduplicated.select(*table_columns, *LANDING_ORDER),
        profile.cleaning,
        _FILE_COLUMNS,
    )
    latest_bars = keep_last_packed(imputed, KEY, f"struct({', '.join(LANDING_ORDER)})")
    return with_load_timestamp(filter_to_universe(latest_bars, universe), clock)


def overwrite_quarantine(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine snapshot with the rejected files and lines, and return its contents."""
    rejects = get_rejected_lines(lines)
    snapshot = Snapshot(warehouse.folder("quarantine"), rejects.schema)
    snapshot.write(rejects)
    return snapshot.read()


def load_drops(
    files: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    clock: Clock,
    profile: Profile = SHIPPED,
) -> DataFrame:
    """Upsert the bars parsed from ``files`` into the bar table and return the quarantined records."""
    with warehouse.audit_trail.recording("drop_folder", clock) as run:
        with run.stage("parse"):
            lines = parse_and_materialize(files)
        with run.stage("load"):
            upserted = warehouse.bars(profile.schema).upsert(
                landed_bars(lines, universe, clock, profile)
            )
            run.counts["rows_loaded"] = upserted.n_rows
        with run.stage("quarantine"):
            return overwrite_quarantine(lines, warehouse)
