"""Generators for small input tables covering the edge cases their schemas allow.

All data is synthetic, including the corrupted files and error messages.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barwarden.schemas import PRICES, RAW_VALUES, STORED_VALUES
from barwarden.sources.dataset import TABLE_SCHEMAS

Rows = list[dict[str, object]]

TODAY = date(2024, 3, 11)
CALM = [f"CALM{i}" for i in range(6)]
EDGE_CASE_TICKERS = [
    *("AAA", "aaa", " AAA", "AAA ", "\uff21\uff21\uff21", ""),
    *("O'Q", 'A,"B"', "\u00e9", "e\u0301", "\U0001d400", "ticker", "#1", "N\r\nL"),
]
EDGE_CASE_DOUBLES = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
EDGE_CASE_VOLUMES = [
    *EDGE_CASE_DOUBLES,
    99.9,
    100.0,
    -0.9,
    1200.7,
    2.0**63,
    -(2.0**63),
    1e30,
]
REVIEW_LABELS = [True, False, None]
NUMBER_TEXTS = [
    *(
        "12.5",
        " 7.10 ",
        "+3",
        "2.6e+01",
        "1200.7",
        "-1200.7",
        ".5",
        "5.",
        "-0",
        "007",
        "1e19",
        "1e-999",
    ),
    *(
        "",
        " ",
        "x",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "$12.50",
        "1.2M",
        "1 200",
        "1_0",
        "12d",
        "0x1p3",
        "１２",
    ),
    *("7.1.5", "\t4", "e5", "-", "."),
]
DATE_TEXTS = [
    *(f"2024-02-{day:02d}" for day in range(19, 31)),
    *("2024-02-20 00:00:00-05:00", "2024-02-211", "2019-12-31", "2024-03-11"),
    *(
        "2024-2-5",
        " 2024-02-05",
        "2023-02-29",
        "2024-13-01",
        "02/14/2024",
        "2024-02",
        "",
    ),
]
HEADERS = [
    ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"],
    ["VOLUME", "ADJ. CLOSE", "Stock Splits", "DIVIDEND", "CLOSE", "Währung", "D.a.t.e"],
    ["date", " close", "Dividends", "", "open"],
    ["Date"],
    ["Day", "Close"],
    ["Date", "Adj Close", "Adj. Close"],
    ["Date", "Ä", "ä"],
    ["Close", "Close"],
]


def write_tables(folder: Path, tables: dict[str, Rows]) -> str:
    """Write every input table as Parquet and return the folder path. Tables not in ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate shuffled rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "universe": [
            {"ticker": ticker}
            for ticker in [
                *CALM,
                *rng.sample(EDGE_CASE_TICKERS, 10),
                "CALM0",
                "ABSENT",
                "LATE",
            ]
        ],
        "stored_bars": _generate_stored_bars(rng),
        "raw_bars": _generate_raw_bars(rng),
        "bar_updates": _generate_bar_updates(rng),
        "drop_files": _generate_drop_files(rng),
        "provider_replies": _generate_provider_replies(rng),
        "browse_requests": _generate_browse_requests(rng),
        "move_reviews": [
            {
                "review_id": review_id,
                "ticker": _random_ticker(rng),
                "date": _random_date(rng),
                "is_error": rng.choice(REVIEW_LABELS),
            }
            for review_id in range(300)
        ],
        "deliveries": [
            {
                "delivery_id": delivery_id,
                "as_of": TODAY - timedelta(days_ago),
                "started_at": _random_timestamp(rng),
            }
            for delivery_id, days_ago in [
                (-2, 400),
                (1, 30),
                (2, 9),
                (3, 9),
                (5, 12),
                (8, 2),
                (9, 1),
                (10, 0),
                (11, -3),
            ]
        ],
        "holidays": [
            {"holiday_date": day, "holiday_name": rng.choice(["Founders' Day", None])}
            for day in [
                date(2020, 1, 1),
                date(2024, 1, 1),
                *(TODAY - timedelta(days_ago) for days_ago in (2, 3, 3, 4, 20, 21)),
            ]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_ticker(rng: random.Random) -> str | None:
    return rng.choice([*EDGE_CASE_TICKERS, *CALM[:2], "UNLISTED", None])


def _random_date(rng: random.Random) -> date | None:
    edge_cases = [
        None,
        date(2019, 3, 12),
        date(2019, 3, 13),
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2022, 12, 31),
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.06
        else TODAY + timedelta(rng.randint(-40, 3))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    # 02:30 on 2024-03-10 does not exist in New York because of the daylight saving transition.
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    return dst_gap_time - timedelta(
        days=rng.choice([0, 0, 3]), microseconds=rng.choice([0, 1, 600_001])
    )


def _random_price(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_DOUBLES)
        if rng.random() < 0.3
        else rng.choice([100.0, 150.0, 115.0, 50.0, 160.0, 0.1 + 0.2])
    )


def _generate_stored_bars(rng: random.Random) -> Rows:
    bars = {}
    for index, ticker in enumerate(CALM):
        close = 100.0
        for days_ago in range(420, index % 3 * 3 - 1, -1):
            day = TODAY - timedelta(days_ago)
            if (day.weekday() > 4 and index) or (index > 2 and rng.random() < 0.02):
                continue
            close = (
                close
                if 50 < days_ago < 60 + index
                else round(close * math.exp(rng.gauss(0, 0.01)), 2)
            )
            reported_close = close
            if index and rng.random() < (
                0.15 if 345 < days_ago < 375 else 0.002 * index
            ):
                reported_close = rng.choice(
                    [close * 3, close * 1.2, close / 4, None, math.nan, 0.0]
                )
            bars[ticker, day] = {
                "open": close,
                "high": close + 1,
                "low": close - 1,
                "close": reported_close,
                "volume": days_ago + 1,
            }
    for ticker, min_days_ago, max_days_ago in [
        ("COPY1", 9, 30),
        ("COPY2", 26, 40),
        ("COPY3", 1, 4),
    ]:
        days = [
            TODAY - timedelta(days_ago)
            for days_ago in range(min_days_ago, max_days_ago + 1)
        ]
        bars |= {(ticker, day): bars["CALM0", day] for day in days}
    for ticker in EDGE_CASE_TICKERS:
        for day in sorted(
            {_random_date(rng) for _ in range(rng.choice([1, 2, 5, 60]))} - {None}
        ):
            volume = rng.choice([None, 0, -1, 500, 500, 2**53 + 1])
            bars[ticker, day] = {
                **{name: _random_price(rng) for name in (*PRICES, "dividend")},
                "volume": volume,
            }
    bars["LATE", TODAY + timedelta(5)] = {"close": 1.0, "volume": 1}
    bars["EARLY", date(1969, 12, 26)] = bars["EARLY", date(1970, 1, 6)] = {
        "close": 1.0,
        "volume": 1,
    }
    return [
        {
            "ticker": ticker,
            "date": day,
            **values,
            "updated_at": rng.choice([None, _random_timestamp(rng)]),
        }
        for (ticker, day), values in sorted(bars.items())
    ]


def _generate_raw_bars(rng: random.Random) -> Rows:
    rows = [
        {
            "ticker": _random_ticker(rng),
            "date": _random_date(rng),
            **{name: _random_price(rng) for name in RAW_VALUES},
            "volume": rng.choice(EDGE_CASE_VOLUMES),
            "dividend": rng.choice([*EDGE_CASE_DOUBLES, 0.5, 100.0]),
            "stock_splits": rng.choice([*EDGE_CASE_DOUBLES, 2.0, 0.5]),
        }
        for _ in range(900)
    ]
    rows += [*rng.choices(rows, k=200), *[rows[0]] * 300]
    rows.append({"ticker": "ABSENT", "date": TODAY - timedelta(4), "open": 1.0})
    return [
        {
            **row,
            "ingest_seq": ingest_seq,
            "delivery_id": rng.choice([-2, 1, 2, 3, 4, 5, 8, 10, 11]),
            "received_at": _random_timestamp(rng)
            - timedelta(hours=rng.choice([0] * 50 + [-50, 36, 144, 200, 300])),
        }
        for row, ingest_seq in zip(
            rows, rng.sample(range(-5000, 5000), len(rows)), strict=True
        )
    ]


def _generate_bar_updates(rng: random.Random) -> Rows:
    def random_bar_time() -> datetime | None:
        return (day := _random_date(rng)) and datetime(
            day.year, day.month, day.day, rng.choice([0, 2, 23]), 30
        )

    return [
        {
            "update_id": update_id,
            "ticker": _random_ticker(rng),
            "bar_time": random_bar_time(),
            **{
                name: rng.choice([*NUMBER_TEXTS, "4\n", None, None, "100", "150"])
                for name in STORED_VALUES
            },
            "updated_at": rng.choice(
                [None, _random_timestamp(rng), datetime(1969, 7, 1, 1, 1, 1, 999_999)]
            ),
            "note": "made up",
        }
        for update_id in rng.sample(range(-500, 5000), 500)
    ]


def _generate_csv_lines(rng: random.Random) -> list[str]:
    header = rng.choice(HEADERS[:2] * 4 + HEADERS)
    lines = [",".join(header)]
    for _ in range(rng.randint(0, 25)):
        line = ",".join(rng.choice(_sample_values_for(name)) for name in header)
        lines.append(
            rng.choice(
                [line] * 15
                + [
                    "",
                    " ",
                    line + ",",
                    line[:7],
                    lines[0],
                    "\ufeff" + line,
                    line + "\r",
                ]
            )
        )
    return lines


def _generate_json_lines(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(rng.randint(0, 25)):
        fields = []
        for name in rng.choice(HEADERS[:2] * 6 + HEADERS):
            literals = [
                "null",
                "true",
                "12.25",
                "-3",
                "1e999",
                "2E2",
                "[1]",
                '{"a":1}',
                "123456789012345678901234",
            ]
            value = (
                rng.choice(literals)
                if rng.random() < 0.3
                else json.dumps(rng.choice(_sample_values_for(name)))
            )
            fields.append(
                f"{json.dumps(name, ensure_ascii=rng.random() < 0.5)}: {value}"
            )
        line = "{" + ",".join(fields) + "}"
        malformed = [
            line[:-1],
            line + line,
            f"{line},{line}",
            line + "]",
            f"[{line}]",
            line.replace('"', "'"),
        ]
        malformed += [
            line[:-1] + ",}",
            line[:-1] + ',"low":NaN}',
            line + ',{"end":"0"}]',
            "null",
            "{}",
            "7",
            "",
            " ",
        ]
        lines.append(
            rng.choice(malformed)
            if rng.random() < 0.25
            else rng.choice([line, f" {line}\t"])
        )
    return lines


def _sample_values_for(column_name: str) -> list[str]:
    return (
        DATE_TEXTS if column_name.lower().replace(".", "") == "date" else NUMBER_TEXTS
    )


def _generate_drop_files(rng: random.Random) -> Rows:
    bodies = {
        "AAA_a.csv": None,
        "AAA_b.csv": "",
        "AAA_c.jsonl": None,
        "AAA_d.jsonl": "",
        "AAA_e.csv": "\r\nDate\n",
    }
    for index in range(120):
        extension = rng.choice([".csv"] * 6 + [".jsonl"] * 4 + [".csv.tmp", ".CSV"])
        line_end = rng.choice(["\n", "\r\n"])
        text = line_end.join(
            _generate_json_lines(rng)
            if extension == ".jsonl"
            else _generate_csv_lines(rng)
        )
        name = f"{rng.choice([*CALM[:2], *EDGE_CASE_TICKERS[:6]])}{rng.choice(['_', '_', '_x_', ''])}{index}{extension}"
        bodies[name] = rng.choice(["", "\ufeff"]) + text + rng.choice(["", line_end])
    return [
        {"file_name": name, "landed_at": _random_timestamp(rng), "body": body}
        for name, body in bodies.items()
    ]


def _generate_provider_replies(rng: random.Random) -> Rows:
    header_layouts = [
        [
            ["Open", "X"],
            ["High", "X"],
            ["Low", "X"],
            ["Close", "X"],
            ["Adj. Close", "X"],
            ["Volume", "X"],
        ],
        [
            ["CLOSE"],
            ["close"],
            None,
            [],
            [None, "Open"],
            ["Stock Splits"],
            ["Dividend"],
            ["OPEN"],
        ],
        [["open"], ["close"]],
        [["Message", "Open"]],
        [],
        None,
    ]

    def random_bar() -> dict[str, object] | None:
        cells = [_random_price(rng) for _ in range(rng.choice([8, 8, 8, 9, 3]))]
        return rng.choice(
            [{"date": _random_date(rng), "cells": cells}] * 15
            + [{"date": _random_date(rng)}, None]
        )

    tickers = [
        ticker
        for ticker in (*CALM, *EDGE_CASE_TICKERS, "LATE")
        for _ in range(rng.randint(0, 5))
    ]
    return [
        {
            "reply_id": reply_id,
            "ticker": ticker,
            "error_text": rng.choice([None, None, None, None, "timed out", ""]),
            "headers": rng.choice(header_layouts[:3] + header_layouts),
            "bars": rng.choice(
                [None, [], [None], *[[random_bar() for _ in range(30)]] * 3]
            ),
        }
        for ticker, reply_id in zip(
            tickers, rng.sample(range(-100, 1000), len(tickers)), strict=True
        )
    ]


def _generate_browse_requests(rng: random.Random) -> Rows:
    return [
        {
            "request_id": request_id,
            "tickers": rng.choice(
                [None, [], *[[_random_ticker(rng) for _ in range(8)]] * 6]
            ),
            "start_date": rng.choice(
                [_random_date(rng), _random_date(rng), date(1900, 1, 1)]
            ),
            "end_date": rng.choice(
                [_random_date(rng), _random_date(rng), date(9999, 12, 31)]
            ),
        }
        for request_id in range(60)
    ]
