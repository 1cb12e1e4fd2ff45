"""Mix data sources to target weights using balanced sampling.

All documents in a source have the same expected number of copies. The integer part is guaranteed, and the cube method
selects which documents get one extra copy, so that each source's word and document counts match their expected totals.
The flight phase runs in parallel on blocks of each source and leaves at most two documents per block undecided. These
are pooled into new blocks and the phase repeats until one block per source remains for the landing phase.
"""

import zlib
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.llm.corpus import pack_keyed_rows, replicate_rows, apply_row_counts
from barwarden.llm.cube import run_flight_phase, run_landing_phase
from barwarden.operators.joins import salted_join
from barwarden.session import register_pickle_by_value
from barwarden.storage.workspace import materialise

# Wrap the source in an array to get a null-safe join key.
_STRATUM = "array(source) AS stratum"
# monotonically_increasing_id() is the partition id times this value, plus the row's offset within the partition.
_IDS_PER_PARTITION = 1 << 33


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``copies`` and ``text_digest`` per row.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources in proportion to
    ``weights`` (``source``, ``weight``). Each source is capped at ``max_repeats`` times its size, and any excess is
    redistributed to the others. A source without a positive weight gets no copies. Each source deviates from its
    target by less than one document's size. The result depends on ``seed`` but not on the partitioning. Tasks process
    blocks of about ``block_rows`` documents.

    A null source is treated as a regular source. Texts are never truncated. Null and empty texts have size 0, and a
    source containing only those gets no copies. Duplicate rows and rows with a null ``doc_id`` are each sampled
    separately. Other columns are ignored, and empty input returns no rows.
    """
    if block_rows < 4:
        raise ValueError("a block must hold what at least two others leave open")
    size_expr = r"bigint(coalesce(regexp_count(text, r'\S+'), 0)) AS size"
    keyed = pack_keyed_rows(docs.select("doc_id", "source", "text"), _digest).select(
        "name.*", "row.source", "row.text"
    )
    sizes = materialise(
        keyed.selectExpr("doc_id", "text_digest", _STRATUM, size_expr), "sizes"
    )
    sources = _with_targets(_source_totals(sizes, weights), budget, max_repeats)
    # Number duplicate rows so that they are distributed across blocks deterministically.
    row_counts = sizes.groupBy(*sizes.columns).count()
    undecided = (
        replicate_rows(
            salted_join(row_counts, sources, "stratum", spread_by="doc_id, text_digest")
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(target, source_size), 0) AS rate",
            f"ceil(n_docs / {block_rows:d}) AS n",
        )
        .selectExpr(
            *sizes.columns,
            "source_size",
            "target",
            "floor(rate) AS certain",
            "rate - floor(rate) AS chance",
            "n AS n_blocks",
            "pmod(xxhash64(doc_id, text_digest, repeat_no), n) AS block",
        )
    )
    register_pickle_by_value()
    decided, fan_in = [], block_rows // 2
    while not decided or not undecided.isEmpty():
        blocks = undecided.groupBy("stratum", "block")
        flight_df = materialise(
            blocks.applyInArrow(
                lambda block: _run_block_flight_phase(block, seed), undecided.schema
            ),
            "flight",
        )
        decided.append(flight_df.where("chance IN (0, 1)"))
        undecided = flight_df.where("chance > 0 AND chance < 1").withColumns(
            {
                "n_blocks": F.expr(f"ceil(n_blocks / {fan_in})"),
                "block": F.expr(f"block DIV {fan_in}"),
            }
        )
    copies = "certain + bigint(chance) AS copies"
    return reduce(DataFrame.union, decided).selectExpr(
        "doc_id", "size", "source_size", "target", copies, "text_digest"
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``mix_sources``, preserving all columns.

    Rows are matched on id, source and text, so ids may be duplicated or null. Rows that match on all three are treated
    as duplicates, and one of them receives their combined copy count.
    """
    counts = mix.groupBy("doc_id", "text_digest").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(copies) AS count")
    )
    return apply_row_counts(pack_keyed_rows(docs, _digest), counts)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last.

    There may be as many sources as documents, so the sort is range-partitioned and only the per-partition counts go
    through a global window.
    """
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    sources = materialise(
        sorted_sources.withColumn("id", F.monotonically_increasing_id()), "source-names"
    )
    indexed = sources.selectExpr(
        "source",
        f"id DIV {_IDS_PER_PARTITION} AS part",
        f"id % {_IDS_PER_PARTITION} AS place",
    )
    offsets = (
        indexed.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS start")
    )
    weight = F.get(F.lit(list(cycle)), F.expr(f"int((start + place) % {len(cycle)})"))
    return indexed.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def _digest(text: Column) -> Column:
    return F.xxhash64(text, "source")


def _source_totals(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    valid_weights = weights.selectExpr(_STRATUM, "double(weight) AS weight").where(
        "weight > 0 AND NOT isnan(weight)"
    )
    totals = (
        sizes.unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("stratum")
        .agg(
            F.expr("count(size) AS n_docs"),
            F.expr("sum(size) AS source_size"),
            F.expr("max(weight) AS weight"),
        )
        .fillna({"weight": 0.0})
    )
    return materialise(totals.where("n_docs > 0"), "sources")


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _run_block_flight_phase(block: pa.Table, seed: int) -> pa.Table:
    block = block.sort_by(
        [(name, "descending") for name in ("size", "doc_id", "text_digest", "chance")]
    )
    stratum, n_blocks, block_id = (
        block[name][0].as_py() for name in ("stratum", "n_blocks", "block")
    )
    rng = np.random.default_rng(
        [seed, zlib.crc32(repr(stratum).encode()), n_blocks, block_id]
    )
    balancing_vars = np.column_stack(
        [block["size"].to_numpy(), np.ones(block.num_rows)]
    )
    inclusion_probs = run_flight_phase(block["chance"].to_numpy(), balancing_vars, rng)
    inclusion_probs = (
        run_landing_phase(inclusion_probs, balancing_vars)
        if n_blocks == 1
        else inclusion_probs
    )
    return block.set_column(
        block.schema.get_field_index("chance"),
        block.field("chance"),
        pa.array(inclusion_probs),
    )
