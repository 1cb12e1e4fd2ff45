"""String expressions for normalising column names and ticker symbols and for concatenating labels."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full-width forms U+FF01 to U+FF5E and their ASCII equivalents, in the same order.
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_ASCII_EQUIVALENTS = "".join(map(chr, range(0x21, 0x7F)))


def normal_name(header: Column | str) -> Column:
    """Lowercase a header, replace spaces with underscores and remove dots: ``Adj. Close`` becomes ``adj_close``."""
    name = F.translate(
        header, f"{string.ascii_uppercase} .", f"{string.ascii_lowercase}_"
    )
    # The first call to ``lower`` in a JVM spends seconds loading Unicode tables, which few headers need.
    return F.when(
        name.rlike(r"[\p{IsUppercase}\p{IsTitlecase}]"), F.lower(name)
    ).otherwise(name)


def folded_symbol(ticker: Column | str) -> Column:
    """Normalise a ticker: convert full-width characters to ASCII, uppercase ASCII letters and trim spaces."""
    return F.trim(
        F.translate(
            ticker,
            _FULL_WIDTH + string.ascii_lowercase,
            _ASCII_EQUIVALENTS.upper() + string.ascii_uppercase,
        )
    )


def ticker_from_file_name(file_name: Column | str) -> Column:
    """Extract the ticker from a file name, taking everything before the first underscore."""
    return F.substring_index(file_name, "_", 1)


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels whose condition is true, in order. Return an empty string if none match."""
    return F.concat_ws(
        separator,
        *(F.when(condition, label) for label, condition in conditions.items()),
    )
