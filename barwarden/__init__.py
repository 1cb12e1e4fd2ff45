"""Ingest daily market bars into a table with Spark and run per-ticker data quality checks."""

from barwarden.clock import Clock, DateRange
from barwarden.operators.cleaning import clean_bars
from barwarden.operators.quality import quality_report
from barwarden.operators.selection import universe_of
from barwarden.plans.daily import DailyJob
from barwarden.plans.table_audit import audit_table
from barwarden.plans.warehouse import Warehouse
from barwarden.profiles import (
    GUIDE,
    NOTEBOOK,
    SHIPPED,
    Completeness,
    Freshness,
    Moves,
    Profile,
)
from barwarden.sources.files import FileSource
from barwarden.storage.layout import Grain

__version__ = "0.3.0"

__all__ = [
    "GUIDE",
    "NOTEBOOK",
    "SHIPPED",
    "Clock",
    "Completeness",
    "DailyJob",
    "DateRange",
    "FileSource",
    "Freshness",
    "Grain",
    "Moves",
    "Profile",
    "Warehouse",
    "audit_table",
    "clean_bars",
    "quality_report",
    "universe_of",
]
