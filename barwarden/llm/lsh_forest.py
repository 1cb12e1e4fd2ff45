"""An LSH forest (Bawa, Condie and Ganesan, 2005) represented as sorted MinHash signatures.

Each tree reads the signature from a different offset. The first values determine a document's region (its LSH bucket),
and one bit from each of the next 64 forms its path within that region. Sorting by region and path makes the leaves with
the longest common prefix adjacent. The sort is range-partitioned, so even a very large region is spread across tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwarden.llm.ragged import Ragged, splitmix64

_PATH_BITS = 64
_OTHER_REGION = -1


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate search.

    Two sets with Jaccard similarity s share no region with probability ``(1 - s ** min_depth) ** trees``, which is 3 in
    a million at s = 0.8 with the defaults. Within its region, each document uses the longest path prefix that still
    yields ``neighbours`` candidates.
    """

    trees: int = 32
    min_depth: int = 5
    neighbours: int = 4

    def sign(self, hash_sets: Ragged) -> dict[str, pa.Array]:
        """Compute each hash set's ``signature`` (one byte per MinHash value) and ``digits`` (one bit per value)."""
        factors = (
            splitmix64(np.arange(self.trees * self.min_depth)).astype(np.uint32) | 1
        )
        hashes = hash_sets.values.astype(np.uint32)
        nonempty = hash_sets.lengths > 0
        starts = hash_sets.offsets[:-1][nonempty]
        minima = np.zeros((len(hash_sets), len(factors)), np.uint64)
        minima[nonempty] = splitmix64(
            np.stack(
                [np.minimum.reduceat(hashes * factor, starts) for factor in factors], 1
            )
        )
        tables = {
            "signature": minima.astype(np.uint8),
            "digits": np.packbits(minima >> 63 == 1, axis=1),
        }
        return {
            name: pa.array(map(bytes, table), pa.binary())
            for name, table in tables.items()
        }

    def search(self, signatures: DataFrame) -> DataFrame:
        """Return a (``region``, ``node``) row for each document that shares a region, plus a few singletons.

        ``partner`` is the document's best candidate in that tree, or null if it has none. ``agreement`` is the number
        of bits on which their paths match.
        """
        depth = self.min_depth
        path_bytes = _PATH_BITS // 8
        repeated_digits = f"concat({', '.join(['digits'] * (2 + _PATH_BITS // (self.trees * depth)))})"
        leaves = signatures.selectExpr(
            "*", f"explode(sequence(0, {self.trees - 1})) AS tree"
        ).selectExpr(
            f"xxhash64(tree, substring(signature, tree * {depth} + 1, {depth})) AS region",
            f"substring({repeated_digits}, int(((tree + 1) * {depth} + 7) / 8) + 1, {path_bytes}) AS path",
            "node",
        )
        sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
            *leaves.columns
        )
        return sorted_leaves.mapInArrow(
            self._search_batches, "region long, node long, partner long, agreement long"
        )

    def candidates(
        self, regions: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted leaf's neighbour indices and a mask of those that share its adaptive-depth prefix."""
        offsets = np.arange(1, self.neighbours + 1)
        indices = np.arange(len(paths))[:, None] + np.concatenate([-offsets, offsets])
        neighbours = indices.clip(0, len(paths) - 1)
        in_region = (neighbours == indices) & (regions[neighbours] == regions[:, None])
        prefix_lengths = np.where(
            in_region,
            _common_prefix_length(paths[neighbours], paths[:, None]),
            _OTHER_REGION,
        )
        depth = np.sort(prefix_lengths, axis=1)[:, -self.neighbours].clip(0)
        return neighbours, prefix_lengths >= depth[:, None]

    def _search_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = batch["region"].to_numpy()
            # Always keep the first and last regions, since they may span batch boundaries.
            same_region = np.concatenate([[True], regions[1:] == regions[:-1], [True]])
            leaves = batch.filter(same_region[:-1] | same_region[1:])
            regions = leaves["region"].to_numpy()
            ids = leaves["node"].to_numpy()
            paths = Ragged.of_texts(leaves["path"]).values.view(">u8").astype(np.uint64)
            neighbours, is_candidate = self.candidates(regions, paths)
            rows = np.arange(len(ids))
            centres = _find_region_centres(regions, paths)
            candidates = np.column_stack([centres, neighbours])
            is_valid = np.column_stack([centres != rows, is_candidate])
            agreements = (
                _PATH_BITS
                - np.bitwise_count(paths[candidates] ^ paths[:, None]).astype(np.int64)
            ) * is_valid
            best = agreements.argmax(axis=1)
            agreement = agreements[rows, best]
            partner = pa.array(ids[candidates[rows, best]], mask=agreement == 0)
            yield pa.record_batch(
                {
                    "region": regions,
                    "node": ids,
                    "partner": partner,
                    "agreement": agreement,
                }
            )


def _common_prefix_length(paths: np.ndarray, other_paths: np.ndarray) -> np.ndarray:
    diff_bits = paths ^ other_paths
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    return _PATH_BITS - np.bitwise_count(diff_bits).astype(np.int64)


def _find_region_centres(regions: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """For each sorted leaf, return the index of the leaf in its region closest to the bitwise majority path.

    For a variant of a heavily duplicated text, many leaves tie for the longest common prefix. The centre is the most
    likely match, since variants differ more from each other than from the original.
    """
    _, starts, region_indices, sizes = np.unique(
        regions, return_index=True, return_inverse=True, return_counts=True
    )
    bits = np.unpackbits(paths.view(np.uint8).reshape(len(paths), -1), axis=1)
    majority = 2 * np.add.reduceat(bits, starts, dtype=np.int32) > sizes[:, None]
    hamming_distances = (bits != majority[region_indices]).sum(axis=1)
    return np.lexsort((hamming_distances, region_indices))[starts][region_indices]
