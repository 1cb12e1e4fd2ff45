"""Near-duplicate detection using an LSH forest, with candidates verified on their full word shingle sets.

1. Deduplicate identical shingle sets. Each representative has a ``node`` id that is unique even if ``doc_id`` is not.
2. Compare each node with its top longest-common-prefix neighbours and compute connected components over the edges.
   This connects even a very large group of near duplicates with work linear in its size.
3. For forest regions that still contain multiple components, use a prefix filter to find the rare shingles that could
   connect them. Documents that only share boilerplate have none, so their texts are not shuffled any further.
4. Compare documents that share a candidate shingle in tiles of bounded size, so that no edge between two documents in
   the same region is missed.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.llm.corpus import select_id_and_text, pack_keyed_rows, apply_row_counts
from barwarden.llm.lsh_forest import LshForest
from barwarden.llm.prefix_filter import find_candidate_shingles
from barwarden.llm.ragged import Ragged, hash_runs, hash_shingles, text_blocks
from barwarden.operators.components import connected_components
from barwarden.operators.joins import with_join_hint, salted_join
from barwarden.session import register_pickle_by_value
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

_BLOCK_BYTES = 512 << 10
_TILE_BYTES = 2 << 20
_MIN_BLOCK_BYTES = 32 << 10
_INITIAL_CANDIDATES = 2
_ROW_OVERHEAD_BYTES = 256
_EDGES_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard index of at least ``percent`` over shingles of ``shingle_words`` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are compared as 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def sets(self, texts: Ragged) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text."""
        lowered = Ragged(
            np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
        )
        return hash_shingles(hash_runs(lowered), self.shingle_words).distinct()

    def allows(
        self, total_size: np.ndarray | int, n_unshared: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return (100 - self.percent) * total_size >= (100 + self.percent) * n_unshared

    def links(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        """Check whether two sorted shingle sets meet the similarity threshold."""
        merged = np.sort(np.concatenate([shingles, other]), kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return n_shared > 0 and self.allows(len(merged), len(merged) - 2 * n_shared)


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A tile holds up to
    ``tile_bytes`` of text. Texts are never truncated. A text shorter than one shingle counts as a single shingle; null
    texts and texts without words have no shingles and never match. Rows with a null ``doc_id`` never match either, and
    are kept with a null component. Duplicate rows get the same result, while different texts with the same id are
    evaluated separately. Other columns are ignored, and empty input produces empty output.
    """
    return _mark_near_duplicates(docs, similarity, forest, tile_bytes).drop(
        "text_digest"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LshForest = LshForest(),
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all columns. All copies of a kept row are retained."""
    dropped = _mark_near_duplicates(docs, similarity, forest, tile_bytes).where(
        "NOT kept"
    )
    row_counts = dropped.groupBy("doc_id", "text_digest").agg(
        F.expr("count(*) AS n_rows"), F.expr("0L AS count")
    )
    return apply_row_counts(pack_keyed_rows(docs, F.xxhash64), row_counts)


def _mark_near_duplicates(
    docs: DataFrame, similarity: Similarity, forest: LshForest, tile_bytes: int
) -> DataFrame:
    register_pickle_by_value()
    texts = select_id_and_text(docs).withColumn("text_digest", F.xxhash64("text"))
    sketches = _compute_sketches(texts, similarity, forest).withColumn(
        "node", F.monotonically_increasing_id()
    )
    sketches = materialise(sketches, "sketches")
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy("digest", "signature", "digits").agg(
        F.expr("min(node) AS node")
    )
    leaves = materialise(forest.search(representatives), "forest-leaves")
    components = _find_components(
        leaves, _get_candidate_texts(texts, sketches, leaves), similarity, tile_bytes
    )

    sets = (
        valid_sketches.groupBy("digest")
        .agg(
            F.expr("min(node) AS node"),
            F.expr("min(doc_id) AS doc_id"),
            F.expr("count(*) AS copies"),
        )
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "doc_id", "coalesce(component, node) AS component")
    )
    sets = materialise(sets, "linked-sets")
    min_doc_ids = sets.groupBy("component").agg(F.expr("min(doc_id) AS smallest"))
    set_labels = salted_join(sets, min_doc_ids, "component", spread_by="digest").select(
        "digest", "smallest"
    )
    labelled = salted_join(sketches, set_labels, "digest", spread_by="node", how="left")
    component_id_expr = (
        "IF(doc_id IS NULL, NULL, coalesce(smallest, doc_id)) AS component_id"
    )
    grouped = labelled.selectExpr(
        "doc_id", "text_digest", "n_shingles", component_id_expr
    )
    return grouped.selectExpr("*", "doc_id <=> component_id AS kept")


def _compute_sketches(
    texts: DataFrame, similarity: Similarity, forest: LshForest
) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_texts in text_blocks(batches, _BLOCK_BYTES):
            sets = similarity.sets(block_texts)
            digests = [
                hashlib.blake2b(sets[row], digest_size=16).digest()
                for row in range(len(sets))
            ]
            key_columns = {
                "doc_id": block["doc_id"],
                "text_digest": block["text_digest"],
            }
            yield pa.record_batch(
                key_columns
                | {"n_shingles": sets.lengths, "digest": digests}
                | forest.sign(sets)
            )

    schema = "doc_id long, text_digest long, n_shingles long, digest binary, signature binary, digits binary"
    return texts.mapInArrow(sketch_batches, schema)


def _get_candidate_texts(
    texts: DataFrame, sketches: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return the text of each node in ``leaves``. Only rows with duplicate keys are shuffled for deduplication."""
    join_keys = ["doc_id", "text_digest"]
    node_lookup = sketches.groupBy(join_keys).agg(
        F.expr("min(node) AS node"), F.expr("count(*) > 1 AS is_repeated")
    )
    node_lookup = node_lookup.join(
        leaves.select("node").distinct(), "node", "left_semi"
    )
    metrics = WriteMetrics(n_rows="count(*)", n_repeated="count_if(is_repeated)")
    node_lookup = materialise(metrics.watching(node_lookup), "suspect-names")
    n_rows, n_repeated = metrics.figures().values()
    candidates = texts.join(with_join_hint(node_lookup, n_rows), join_keys)
    if n_repeated:
        candidates = candidates.where("NOT is_repeated").union(
            candidates.where("is_repeated").distinct()
        )
    return materialise(
        candidates.selectExpr("node", "text", "octet_length(text) AS n_bytes"),
        "suspects",
    )


def _find_components(
    leaves: DataFrame, suspects: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    """Map each ``node`` that has an edge to its ``component``, identified by the component's lowest node id."""
    initial = connected_components(
        _verify_pairs(_top_candidate_pairs(leaves), suspects, similarity)
    )
    candidate_shingles = find_candidate_shingles(
        _build_shingle_sets(
            _find_unresolved_nodes(leaves, initial), suspects, similarity
        ),
        similarity.percent,
    )
    tiles = _tiles(
        _assign_anchors(materialise(candidate_shingles, "meetings")),
        suspects,
        tile_bytes // 2,
    )
    tile_edges = tiles.groupBy("anchor", "row", "column").applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity), _EDGES_SCHEMA
    )
    merges = connected_components(tile_edges).toDF("component", "merged")
    relabelled = salted_join(initial, merges, "component", spread_by="node").selectExpr(
        "node", "merged AS component"
    )
    return (
        initial.union(merges)
        .union(relabelled)
        .groupBy("node")
        .agg(F.expr("min(component) AS component"))
    )


def _top_candidate_pairs(leaves: DataFrame) -> DataFrame:
    """Pair each document with its top neighbours, ranked by total agreement across all trees."""
    rank = "row_number() OVER (PARTITION BY node ORDER BY agreement DESC, partner)"
    return (
        leaves.where("partner IS NOT NULL")
        .repartition("node")
        .groupBy("node", "partner")
        .agg(F.expr("sum(agreement) AS agreement"))
        .selectExpr(
            "greatest(node, partner) AS a",
            "least(node, partner) AS b",
            f"{rank} AS rank",
        )
        .where(F.col("rank") <= _INITIAL_CANDIDATES)
        .select("a", "b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, suspects: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep pairs that meet the threshold. Neighbours come from the same leaf batch, which bounds pairs per document."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, _BLOCK_BYTES):
            sets, other_sets = similarity.sets(texts), similarity.sets(
                Ragged.of_texts(block["other"])
            )
            is_match = np.array(
                [
                    similarity.links(sets[row], other_sets[row])
                    for row in range(len(sets))
                ]
            )
            yield block.select(["a", "b"]).filter(is_match)

    with_left_text = pairs.hint("shuffle_hash").join(
        suspects.selectExpr("node AS a", "text"), "a"
    )
    with_both_texts = with_left_text.join(
        suspects.selectExpr("node AS b", "text AS other").hint("merge"), "b"
    )
    return with_both_texts.mapInArrow(verify_batches, _EDGES_SCHEMA)


def _find_unresolved_nodes(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``node`` and ``component`` of each document in a region with multiple components."""
    members = leaves.join(components, "node", "left")
    members = members.selectExpr(
        "region", "node", "coalesce(component, node) AS component"
    )
    mixed_regions = (
        members.groupBy("region")
        .agg(F.expr("min(component) < max(component) AS is_mixed"))
        .where("is_mixed")
    )
    unresolved = (
        salted_join(members, mixed_regions, "region", spread_by="node")
        .select("node", "component")
        .distinct()
    )
    return materialise(unresolved, "unsettled")


def _build_shingle_sets(
    nodes: DataFrame, suspects: DataFrame, similarity: Similarity
) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, _BLOCK_BYTES):
            sets = similarity.sets(texts)
            shingles = pa.ListArray.from_arrays(
                sets.offsets.astype(np.int32), sets.values.view(np.int64)
            )
            yield block.select(["node", "component"]).append_column(
                "shingles", shingles
            )

    sets = suspects.join(nodes, "node").mapInArrow(
        shingle_batches, "node long, component long, shingles array<long>"
    )
    return materialise(sets, "shingle-sets")


def _assign_anchors(candidate_shingles: DataFrame) -> DataFrame:
    """Assign documents to an ``anchor``, the largest component on each shingle shared by multiple components.

    Returns one row per anchor and document. A large group of near duplicates shares many shingles, but these have the
    same anchor, so the group is processed only once.
    """
    anchors = (
        candidate_shingles.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("min_by(component, struct(-count, component)) AS anchor"),
            F.expr("count(*) AS n_components"),
        )
        .where("n_components > 1")
    )
    anchored = salted_join(candidate_shingles, anchors, "shingle", spread_by="node")
    return anchored.groupBy("anchor", "node", "component").agg(
        F.expr("bool_or(leads) AS leads")
    )


def _tiles(anchored: DataFrame, suspects: DataFrame, block_bytes: int) -> DataFrame:
    """Distribute texts to tiles, each pairing a block of probes (``row``) with a block of all documents (``column``).

    Every missing edge has an endpoint outside the anchor and an endpoint flagged ``leads``. The smaller of these two
    groups is used as the probes. The block size shrinks as needed to give every shuffle partition a block.
    """
    sized = anchored.join(
        suspects.selectExpr("node", f"n_bytes + {_ROW_OVERHEAD_BYTES} AS load"), "node"
    )
    metrics = WriteMetrics(load="coalesce(sum(load), 0)")
    sized = materialise(
        metrics.watching(sized.selectExpr("*", "component != anchor AS is_stray")),
        "anchored",
    )
    bytes_per_partition = metrics.figures()["load"] // int(
        sized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_bytes = min(block_bytes, max(bytes_per_partition, _MIN_BLOCK_BYTES))
    grids = (
        sized.groupBy("anchor")
        .agg(
            F.expr("sum(IF(is_stray, load, 0))"),
            F.expr("sum(IF(leads, load, 0))"),
            F.sum("load"),
        )
        .toDF("anchor", "strays", "leaders", "everyone")
        .selectExpr(
            "anchor",
            "strays <= leaders AS strays_probe",
            f"greatest(ceil(least(strays, leaders) / {block_bytes:d}), 1) AS n_rows",
            f"ceil(everyone / least(greatest(least(strays, leaders), {_MIN_BLOCK_BYTES}), {block_bytes:d})) n_columns",
        )
    )
    column_tiles = "transform(sequence(0, n_rows - 1), n -> named_struct('row', n, 'column', own_column))"
    row_tiles = "transform(sequence(0, n_columns - 1), n -> named_struct('row', own_row, 'column', n))"
    return (
        salted_join(sized, grids, "anchor", spread_by="node")
        .selectExpr(
            "*",
            "pmod(hash(node), n_rows) AS own_row",
            "pmod(xxhash64(node), n_columns) AS own_column",
        )
        .selectExpr("*", "IF(strays_probe, is_stray, leads) AS probes")
        .hint("shuffle_hash")
        .join(suspects, "node")
        .selectExpr(
            "*",
            f"inline(IF(probes, array_union({column_tiles}, {row_tiles}), {column_tiles}))",
        )
        .selectExpr(
            "anchor",
            "row",
            "column",
            "component",
            "probes AND row = own_row AS is_probe",
            "text",
        )
    )


def _find_tile_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return enough edges between the tile's components to connect each probe to every document similar to it."""
    sets = similarity.sets(Ragged.of_texts(tile["text"]))
    sizes = sets.lengths
    parities = _parity_bitmaps(sets)
    components = tile["component"].to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        n_unshared = np.bitwise_count(parities ^ parities[probe]).sum(
            axis=1, dtype=np.int64
        )
        n_unshared = np.maximum(n_unshared, np.abs(sizes - sizes[probe]))
        candidates = np.flatnonzero(similarity.allows(sizes + sizes[probe], n_unshared))
        candidates = candidates[np.argsort(n_unshared[candidates])]
        while (
            candidates := candidates[components[candidates] != components[probe]]
        ).size:
            if similarity.links(sets[probe], sets[candidates[0]]):
                edges.append((components[probe], components[candidates[0]]))
                components[components == components[probe]] = components[candidates[0]]
            candidates = candidates[1:]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _parity_bitmaps(sets: Ragged) -> np.ndarray:
    """Build a bitmap per set in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    width = 64 * (1 + len(sets.values) // (16 * len(sets)))
    bit_indices = sets.row_numbers() * width + (sets.values % width).astype(np.int64)
    is_odd = np.bincount(bit_indices, minlength=len(sets) * width) % 2 == 1
    return np.packbits(is_odd).view(np.uint64).reshape(len(sets), -1)
