"""Helpers for building small document DataFrames. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = ["an", "ble", "er", "ing", "lo", "mé", "on", "re", "sch", "th", "tion", "ü"]
# Column names that the operators also use internally.
CLASHING_COLUMNS = [
    "chunks",
    "copies",
    "count",
    "digest",
    "ids",
    "kind",
    "label",
    "row",
    "salt",
    "score",
    "size",
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    return "".join(
        word + rng.choice(separators) for word in random_words(rng, n_words)
    ).capitalize()


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "Word"),
    (
        -5,
        "A repeated row, and it's ΟΔΟΣ İx 日本語 😀\x00\x1c\x85 é <|endoftext|>  <|ENDOFTEXT|> 12.",
    ),
    (
        -5,
        "A repeated row, and it's ΟΔΟΣ İx 日本語 😀\x00\x1c\x85 é <|endoftext|>  <|ENDOFTEXT|> 12.",
    ),
    (None, "A row without an id."),
    (-6, generate_text(-6, 60_000)),
    (2**62 + 1, "z" * 20_000),
]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns to test name collisions."""
    ids, texts, sources = ([(*row, None)[index] for row in rows] for index in range(3))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {"source": pa.array(sources, pa.string())}
    columns |= dict.fromkeys(
        CLASHING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def make_labels_df(spark, labels):
    """Build a DataFrame from (doc_id, label) pairs."""
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def sorted_rows(rows):
    """Return the rows of a DataFrame or iterable as tuples, sorted by ``repr`` to handle nulls."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
