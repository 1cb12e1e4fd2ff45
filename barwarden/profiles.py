"""Configuration for fetching, cleaning and quality checks, with three preset profiles.

All settings are frozen dataclasses. Use ``Profile.with_quality`` or ``dataclasses.replace`` to override single rules.
"""

from dataclasses import dataclass, field, replace
from datetime import date
from enum import StrEnum, auto
from typing import Self

from pyspark.sql.types import StructType

from barwarden.clock import NEW_YORK_CLOSE, DateRange, MarketClose
from barwarden.schemas import BARS, EXTENDED_BARS, PRICES


class FetchOutcome(StrEnum):
    """Outcome of a provider request. A response without bars is malformed unless it has an ``open`` column."""

    OK = auto()
    EMPTY = auto()
    MALFORMED = auto()
    ERROR = auto()


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum request attempts per ticker and the backoff between them, in seconds."""

    attempts: int = 3
    base_pause: float = 5
    exponential: bool = False
    retry_empty: bool = False
    pause_without_bars: float | None = None
    pause_after_last: bool = False

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a retry policy needs at least one attempt")

    @property
    def final_outcomes(self) -> tuple[FetchOutcome, ...]:
        """The outcomes that are not retried."""
        return (
            (FetchOutcome.OK,)
            if self.retry_empty
            else (FetchOutcome.OK, FetchOutcome.EMPTY)
        )

    def pause_after(self, attempt: int, outcome: FetchOutcome) -> float:
        """Return the backoff in seconds after the given attempt (1-based)."""
        if outcome in self.final_outcomes or (
            attempt == self.attempts and not self.pause_after_last
        ):
            return 0
        if outcome != FetchOutcome.ERROR and self.pause_without_bars is not None:
            return self.pause_without_bars
        return self.base_pause * (2 ** (attempt - 1) if self.exponential else attempt)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for cleaning raw bars and thresholds for flagging suspect values in the cleaning report."""

    filled_columns: tuple[str, ...] = PRICES
    fill_backward: bool = False
    require_close: bool = False
    zero_defaults: bool = True
    outlier_threshold: float = 0.5
    min_volume: float = 100


class Freshness(StrEnum):
    """Freshness criterion for a ticker's latest bar.

    ``BUSINESS_DAY``: dated on or after the previous weekday.
    ``CALENDAR_DAY``: dated yesterday or later.
    ``MAX_AGE``: the start of its date in UTC is less than ``max_age_hours`` ago.
    """

    BUSINESS_DAY = auto()
    CALENDAR_DAY = auto()
    MAX_AGE = auto()


class Completeness(StrEnum):
    """Baseline for a ticker's completeness ratio.

    ``OBSERVED``: the stored dates in the window's date range. The ratio is always 1.0, so gaps are not detected.
    ``WEEKDAYS``: the weekdays in the window's date range. The ratio must exceed the target.
    ``TRAILING``: the ``trailing_days`` before the latest bar. The ratio must meet or exceed the target.
    """

    OBSERVED = auto()
    WEEKDAYS = auto()
    TRAILING = auto()


class Moves(StrEnum):
    """Reference close for the price move check.

    ``FROM_OLDER``: the previous non-missing close. A return at or above the threshold fails.
    ``FROM_NEWER``: the next non-missing close. A return at or above the threshold fails.
    ``FROM_NEXT_ROW``: the next row's close by date, even if missing. A change strictly above the threshold fails.
    """

    FROM_OLDER = auto()
    FROM_NEWER = auto()
    FROM_NEXT_ROW = auto()


@dataclass(frozen=True)
class QualityRules:
    """Settings for the four quality checks on a ticker's latest ``window_rows`` bars (all bars if None)."""

    window_rows: int | None = 252
    freshness: Freshness = Freshness.BUSINESS_DAY
    max_age_hours: float = 24
    market_close: MarketClose = NEW_YORK_CLOSE
    completeness: Completeness = Completeness.OBSERVED
    completeness_target: float = 0.98
    trailing_days: int = 30
    check_volume: bool = True
    moves: Moves = Moves.FROM_OLDER
    move_threshold: float = 0.5
    describe_issues: bool = False

    def __post_init__(self) -> None:
        if self.window_rows is not None and self.window_rows < 1:
            raise ValueError(
                "window_rows must be positive, or None for the whole history"
            )
        if self.move_threshold <= 0:
            raise ValueError("move_threshold must be positive")


@dataclass(frozen=True)
class Profile:
    """Configuration for a daily run, excluding its input, target table and clock."""

    name: str
    schema: StructType = field(default_factory=lambda: BARS)
    history_start: date = date(2020, 1, 1)
    lookback_days: int | None = None
    retry: RetryPolicy = RetryPolicy()
    cleaning: CleaningRules = CleaningRules()
    quality: QualityRules = QualityRules()
    audit_every_run: bool = False
    warn_on_few_tickers: bool = False
    load_start: date | None = None

    def dates(self, as_of: date) -> DateRange:
        """Return the date range to load, preferring ``load_start``, then ``lookback_days``, then ``history_start``."""
        if self.load_start is not None:
            return DateRange(self.load_start, as_of)
        if self.lookback_days is not None:
            return DateRange.lookback(as_of, self.lookback_days)
        return DateRange(self.history_start, as_of)

    def history(self, as_of: date) -> DateRange:
        """Return the date range the table should retain. It has no lower bound if ``lookback_days`` is set."""
        return DateRange(
            self.history_start if self.lookback_days is None else date.min, as_of
        )

    def with_quality(self, **overrides: object) -> Self:
        """Return a copy of this profile with the given quality rule overrides."""
        return replace(self, quality=replace(self.quality, **overrides))


SHIPPED = Profile("shipped")

NOTEBOOK = Profile(
    "notebook",
    retry=RetryPolicy(retry_empty=True),
    quality=QualityRules(
        freshness=Freshness.MAX_AGE,
        completeness=Completeness.WEEKDAYS,
        check_volume=False,
        moves=Moves.FROM_NEWER,
    ),
)

GUIDE = Profile(
    "guide",
    schema=EXTENDED_BARS,
    lookback_days=1825,
    retry=RetryPolicy(
        base_pause=1,
        exponential=True,
        retry_empty=True,
        pause_without_bars=1,
        pause_after_last=True,
    ),
    cleaning=CleaningRules(
        filled_columns=(*PRICES, "adj_close", "volume"),
        fill_backward=True,
        require_close=True,
        zero_defaults=False,
    ),
    quality=QualityRules(
        window_rows=None,
        freshness=Freshness.CALENDAR_DAY,
        completeness=Completeness.TRAILING,
        check_volume=False,
        moves=Moves.FROM_NEXT_ROW,
        move_threshold=0.15,
        describe_issues=True,
    ),
    audit_every_run=True,
    warn_on_few_tickers=True,
)

PROFILES = {profile.name: profile for profile in (SHIPPED, NOTEBOOK, GUIDE)}
