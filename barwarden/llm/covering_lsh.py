"""Group 64-bit codes that lie within a Hamming radius of each other using covering LSH (Pagh, 2016).

Each bit position is assigned a non-zero vector of r + 1 bits. The hash table for such a vector v masks in the
positions whose vector has an odd dot product with v. For any r positions, some v has an even dot product with all of
their vectors, so two codes within radius r are equal under some table's mask and collide in one of its buckets.

Codes in a normal-sized bucket are compared pairwise. Oversized buckets are never collected: their codes agree on the
masked bits, so two are within the radius exactly when flipping up to half the radius of their unmasked bits takes
both to a common midpoint. This needs a fixed number of keys per code, regardless of bucket size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.llm.ragged import Ragged, concat_ranges, row_blocks
from barwarden.operators.components import connected_components, merge_roots
from barwarden.operators.joins import salted_join
from barwarden.session import register_pickle_by_value
from barwarden.storage.tallies import WriteMetrics
from barwarden.storage.workspace import materialise

_BITS = 64
_MAX_RADIUS = 6
_CODE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class CoveringLsh:
    """Covering LSH with ``2 ** (radius + 1) - 1`` hash tables. Buckets with more than ``crowd`` codes are oversized."""

    radius: int = 4
    crowd: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.radius <= _MAX_RADIUS:
            raise ValueError(f"the radius must be between 0 and {_MAX_RADIUS}")

    def masks(self) -> np.ndarray:
        """Return each table's bitmask. Vectors are assigned round-robin, so each mask keeps about half the bits."""
        vectors = np.arange(1, 2 << self.radius)
        positions = np.arange(_BITS)
        is_masked = (
            np.bitwise_count(vectors[:, None] & vectors[positions % len(vectors)]) % 2
        )
        return (is_masked.astype(np.int64) << positions).sum(axis=1)

    def components(self, codes: DataFrame) -> DataFrame:
        """Label each distinct ``code`` that has a neighbour in the radius with the lowest code in its ``component``."""
        tables = codes.select(
            "code", F.posexplode(F.lit(self.masks())).alias("table", "mask")
        )
        entries = tables.selectExpr(
            "code", "table", "xxhash64(table, code & mask) AS bucket"
        )
        metrics = WriteMetrics(n_crowded="count_if(is_crowded)")
        bucket_sizes = entries.groupBy("bucket", "table").count().where("count > 1")
        shared_buckets = bucket_sizes.selectExpr(
            "bucket", "table", f"count > {self.crowd:d} AS is_crowded"
        )
        shared_buckets = materialise(metrics.watching(shared_buckets), "shared-buckets")
        collisions = salted_join(
            entries.drop("table"), shared_buckets, "bucket", spread_by="code"
        )
        register_pickle_by_value()
        if metrics.figures()["n_crowded"]:
            collisions = materialise(collisions, "collisions")
            oversized = (
                collisions.where("is_crowded")
                .select("code", "table")
                .repartition("code")
            )
            midpoints = oversized.mapInArrow(self._midpoints, "bucket long, code long")
            collisions = (
                collisions.where("NOT is_crowded")
                .select("bucket", "code")
                .union(midpoints)
            )
        groups = (
            collisions.repartition("bucket")
            .groupBy("bucket")
            .agg(F.expr("collect_set(code) AS codes"))
        )
        edges = (
            groups.where("size(codes) > 1")
            .select("codes")
            .mapInArrow(self._links, "a long, b long")
        )
        return connected_components(edges).withColumnRenamed("node", "code")

    def _midpoints(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each code once per midpoint. Bucket size is bounded by the number of possible codes near a midpoint."""
        flip_masks = [
            _flip_masks(~mask, (self.radius + 1) // 2) for mask in self.masks().tolist()
        ]
        for batch in batches:
            codes = batch["code"].to_numpy()
            tables = batch["table"].to_numpy()
            for table in np.unique(tables):
                table_codes = codes[tables == table]
                chunk_size = max(_CODE_BATCH_SIZE // len(flip_masks[table]), 1)
                for chunk in np.split(
                    table_codes, range(chunk_size, len(table_codes), chunk_size)
                ):
                    buckets = (chunk[:, None] ^ flip_masks[table]).ravel()
                    yield pa.record_batch(
                        {
                            "bucket": buckets,
                            "code": chunk.repeat(len(flip_masks[table])),
                        }
                    )

    def _links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch["codes"].offsets.to_numpy(), _CODE_BATCH_SIZE):
                buckets = batch["codes"][rows]
                yield self._spanning_links(
                    Ragged.of_lengths(
                        buckets.flatten().to_numpy(), buckets.value_lengths()
                    )
                )

    def _spanning_links(self, buckets: Ragged) -> pa.RecordBatch:
        """Return at most one edge per code, preserving the connectivity of same-bucket pairs within the radius."""
        codes, nodes = np.unique(buckets.values, return_inverse=True)
        bits = buckets.values.view(np.uint64)
        roots = np.arange(len(codes))
        n_following = np.repeat(buckets.lengths, buckets.lengths) - concat_ranges(
            1, buckets.lengths
        )
        indices = np.arange(len(nodes))
        for offset in range(1, buckets.lengths.max()):
            indices = indices[n_following[indices] >= offset]
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= self.radius
            ]
            roots = merge_roots(roots, nodes[matches], nodes[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(codes)))
        return pa.record_batch({"a": codes[non_roots], "b": codes[roots[non_roots]]})


def _flip_masks(free_mask: int, max_flips: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``max_flips`` of the bits set in ``free_mask``."""
    bits = [1 << position for position in range(_BITS) if free_mask >> position & 1]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64).view(np.int64)
