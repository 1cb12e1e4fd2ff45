"""Column lists and declared schemas of the tables that the library reads and writes.

Every timestamp is a ``timestamp_ntz`` holding UTC, so no result depends on the session's time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

DAILY = "1d"
KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close")
STORED_VALUES = (*PRICES, "volume", "dividend")
RAW_VALUES = (*PRICES, "adj_close", "volume", "dividend", "stock_splits")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, extra: StructType) -> StructType:
    """Return ``base`` followed by the fields of ``extra`` that it does not already contain."""
    return StructType(
        [
            *base.fields,
            *(field for field in extra.fields if field.name not in base.names),
        ]
    )


BARS = build_schema(
    ticker=STRING,
    date=DATE,
    **dict.fromkeys(PRICES, DOUBLE),
    volume=LONG,
    dividend=DOUBLE,
    updated_at=TIMESTAMP,
)

EXTENDED_BARS = build_schema(
    ticker=STRING,
    date=DATE,
    **dict.fromkeys(PRICES, DOUBLE),
    adj_close=DOUBLE,
    volume=LONG,
    dividend=DOUBLE,
    stock_splits=DOUBLE,
    updated_at=TIMESTAMP,
)

RAW_BARS = build_schema(
    ingest_seq=LONG,
    delivery_id=LONG,
    received_at=TIMESTAMP,
    ticker=STRING,
    date=DATE,
    **dict.fromkeys(RAW_VALUES, DOUBLE),
)

BAR_UPDATES = build_schema(
    update_id=LONG,
    ticker=STRING,
    bar_time=TIMESTAMP,
    **dict.fromkeys(STORED_VALUES, STRING),
    updated_at=TIMESTAMP,
    note=STRING,
)

REPLY_HEADERS = ArrayType(ArrayType(STRING))
REPLY_BARS = ArrayType(build_schema(date=DATE, cells=ArrayType(DOUBLE)))
PROVIDER_REPLIES = build_schema(
    reply_id=LONG,
    ticker=STRING,
    error_text=STRING,
    headers=REPLY_HEADERS,
    bars=REPLY_BARS,
)

UNIVERSE = build_schema(ticker=STRING)
DROP_FILES = build_schema(file_name=STRING, landed_at=TIMESTAMP, body=STRING)
REJECTED_RECORDS = build_schema(
    landed_at=TIMESTAMP,
    file_path=STRING,
    record_digest=STRING,
    whole_file=BOOLEAN,
    reason=STRING,
    record=STRING,
    n_lines=LONG,
)
BROWSE_REQUESTS = build_schema(
    request_id=LONG, tickers=ArrayType(STRING), start_date=DATE, end_date=DATE
)
MOVE_REVIEWS = build_schema(review_id=LONG, ticker=STRING, date=DATE, is_error=BOOLEAN)
DELIVERIES = build_schema(delivery_id=LONG, as_of=DATE, started_at=TIMESTAMP)
HOLIDAYS = build_schema(holiday_date=DATE, holiday_name=STRING)
