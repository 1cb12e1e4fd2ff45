"""Exact top-k retrieval within one shard using MaxScore (Turtle and Flood, 1995) with term-pair upper bounds.

MaxScore skips the posting lists of terms whose combined impact cannot reach the k-th best score. Summing per-term
maxima gives a loose bound, since the maxima occur in different documents. Intersecting two posting lists gives a
tighter one: a pair contributes at most the largest of its joint maximum and the two per-term maxima.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from barwarden.llm.ragged import Ragged

_SEEDS_PER_RESULT = 4


@dataclass(frozen=True)
class PairList:
    """The top ``docs`` in the intersection of two posting lists, with their joint ``impacts`` and the maximum."""

    docs: np.ndarray
    impacts: np.ndarray
    maximum: int


@dataclass(frozen=True)
class Ranking:
    """The top ``docs`` and their ``scores`` in rank order, and the number of postings read or probed to find them."""

    docs: np.ndarray
    scores: np.ndarray
    n_touched: int


class PairBoundIndex:
    """A shard's postings and impacts, with cached term-pair intersections for its queries.

    Documents and terms are zero-based indices. A query is a sequence of terms in descending order of expected impact.
    """

    def __init__(
        self, postings: Ragged, impacts: np.ndarray, n_docs: int, k: int
    ) -> None:
        self._postings = postings
        self._impacts = Ragged(impacts, postings.offsets)
        self._n_docs, self._k = n_docs, k
        self._keys = postings.row_numbers() * n_docs + postings.values
        self._maxima = postings.reduce(np.maximum, impacts).tolist()
        self._pairs: dict[tuple[int, int], PairList] = {}

    def add_pairs(self, queries: Iterable[Sequence[int]]) -> None:
        """Intersect the posting lists of adjacent query terms, computing each distinct pair only once."""
        dense_impacts = np.zeros(self._n_docs, np.int64)
        for left, right in {
            pair for terms in queries for pair in pairwise(terms)
        } - self._pairs.keys():
            left_docs = self._postings[left]
            right_docs = self._postings[right]
            dense_impacts[left_docs] = self._impacts[left]
            shared = np.flatnonzero(dense_impacts[right_docs])
            docs = right_docs[shared]
            joint_impacts = (
                dense_impacts[right_docs[shared]] + self._impacts[right][shared]
            )
            dense_impacts[left_docs] = 0
            top_k = _top_k_indices(joint_impacts, self._k)
            self._pairs[left, right] = PairList(
                docs[top_k], joint_impacts[top_k], int(joint_impacts.max(initial=0))
            )

    def bounds(self, terms: Sequence[int]) -> list[int]:
        """Return an upper bound on the score contribution of each suffix of ``terms``.

        Each bound is the minimum sum over all ways to split the suffix into adjacent pairs and single terms.
        """
        bounds = [0] * (len(terms) + 2)
        for i in reversed(range(len(terms))):
            pair = tuple(terms[i : i + 2])
            bounds[i] = self._maxima[terms[i]] + bounds[i + 1]
            if pair in self._pairs:
                pair_bound = max(
                    self._pairs[pair].maximum,
                    self._maxima[pair[0]],
                    self._maxima[pair[1]],
                )
                bounds[i] = min(bounds[i], pair_bound + bounds[i + 2])
        return bounds[: len(terms)]

    def search(self, terms: Sequence[int], min_score: int = 0) -> Ranking:
        """Return the top k documents with positive scores, breaking ties by ascending document index.

        ``min_score`` is a score that k documents in other shards are known to reach. Lower scores are pruned.
        """
        threshold, n_touched = min_score, 0
        if not min_score:
            seeds = self._seeds(terms)
            threshold = self._kth_best(
                self._probe(np.array(terms)[:, None], seeds).sum(axis=0)
            )
            n_touched = len(terms) * len(seeds)
        bounds = self.bounds(terms)
        # A document that only equals the threshold may still win the tie-break, so it must not be pruned.
        n_essential = sum(bound >= threshold for bound in bounds)
        partial_scores = np.zeros(self._n_docs, np.int64)
        for term in terms[:n_essential]:
            partial_scores[self._postings[term]] += self._impacts[term]
            n_touched += len(self._postings[term])
        docs = np.flatnonzero(partial_scores)
        scores = partial_scores[docs]
        for term, bound in zip(terms[n_essential:], bounds[n_essential:], strict=True):
            is_competitive = scores >= threshold - bound
            docs = docs[is_competitive]
            scores = scores[is_competitive]
            if not len(docs):
                break
            scores += self._probe(term, docs)
            n_touched += len(docs)
        top_indices = np.flatnonzero(scores >= threshold)
        top_indices = top_indices[
            np.argsort(-scores[top_indices], kind="stable")[: self._k]
        ]
        return Ranking(docs[top_indices], scores[top_indices], n_touched)

    def _seeds(self, terms: Sequence[int]) -> np.ndarray:
        """Select high-impact documents from the first term and the pair lists to initialise the score threshold."""
        top_k = _top_k_indices(self._impacts[terms[0]], self._k)
        pair_lists = [
            self._pairs[pair] for pair in pairwise(terms) if pair in self._pairs
        ]
        docs = np.concatenate(
            [
                self._postings[terms[0]][top_k],
                *(pair_list.docs for pair_list in pair_lists),
            ]
        )
        impacts = np.concatenate(
            [
                self._impacts[terms[0]][top_k],
                *(pair_list.impacts for pair_list in pair_lists),
            ]
        )
        return np.unique(docs[_top_k_indices(impacts, _SEEDS_PER_RESULT * self._k)])

    def _probe(self, terms: np.ndarray | int, docs: np.ndarray) -> np.ndarray:
        """Look up the impacts of ``terms`` in ``docs`` by binary search, returning 0 where a term is absent."""
        keys = terms * self._n_docs + docs
        indices = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return self._impacts.values[indices] * (self._keys[indices] == keys)

    def _kth_best(self, scores: np.ndarray) -> int:
        return max(int(np.sort(scores)[-self._k]), 1) if len(scores) >= self._k else 1


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray | slice:
    return np.argpartition(values, -k)[-k:] if len(values) > k else slice(None)
