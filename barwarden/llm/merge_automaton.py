"""A deterministic finite automaton over tokens that accepts exactly the encodings produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
from a single state with a self-loop for every symbol. Each merge of u and v then adds an arc uv parallel to every path
u, v, and a copy of the state after u without the arc v.

Two properties keep the tables small. First, all arcs with the same label share a target state, so targets are stored
per label. Second, labels are numbered depth-first, with each token under its left part and later merges first. The arcs
that a merge removes, including those that later merges would add, therefore form one contiguous label range, and a
state is stored as the bounds of its excluded ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from barwarden.llm.ragged import Ragged

_NONE = -1
_START = 0
# Batch encoding takes one vectorised step per symbol of the longest word, so longer words are encoded individually.
_LOCKSTEP_SYMBOLS = 1024


@dataclass(frozen=True)
class _Trie:
    """A trie of the labels' symbol sequences, numbered breadth-first: the n-th set bit of ``edges`` leads to node n.

    ``shorter`` maps each label to the longest label that is a proper prefix of it.
    """

    n_symbols: int
    edges: np.ndarray
    edges_before: np.ndarray
    labels: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, n_symbols: int, label_by_sequence: dict[tuple[int, ...], int]) -> Self:
        prefixes = {
            sequence[:length]
            for sequence in label_by_sequence
            for length in range(len(sequence) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        bits = np.array(
            [nodes[prefix[:-1]] * n_symbols + prefix[-1] for prefix in nodes if prefix],
            np.uint64,
        )
        edges = np.zeros(len(nodes) * n_symbols // 64 + 1, np.uint64)
        np.bitwise_or.at(edges, bits >> 6, np.uint64(1 << 63) >> (bits & 63))
        edges_before = np.cumulative_sum(
            np.bitwise_count(edges), dtype=np.int32, include_initial=True
        )
        labels = np.array(
            [label_by_sequence.get(prefix, _NONE) for prefix in nodes], np.int32
        )
        ancestor_labels = [_NONE]
        node_labels = labels.tolist()
        for parent in (bits // n_symbols).tolist():
            ancestor_labels.append(
                ancestor_labels[parent]
                if node_labels[parent] == _NONE
                else node_labels[parent]
            )
        prefix_labels = np.full(labels.max() + 1, _NONE, np.int32)
        prefix_labels[labels[labels != _NONE]] = np.array(ancestor_labels)[
            labels != _NONE
        ]
        return cls(n_symbols, edges, edges_before, labels, prefix_labels)

    def step(
        self, nodes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (node, symbol) pairs that have an edge, and the corresponding child nodes."""
        bits = nodes * self.n_symbols + symbols
        prefix_bits = self.edges[bits >> 6] >> (~bits & 63).astype(np.uint64)
        found = np.flatnonzero(prefix_bits & 1 == 1)
        return found, self.edges_before[bits[found] >> 6] + np.bitwise_count(
            prefix_bits[found]
        )

    def longest_labels(self, word: np.ndarray) -> np.ndarray:
        """Return the label of the longest match starting at each position in ``word``."""
        longest = np.empty(len(word), np.int32)
        starts = np.arange(len(word))
        nodes = np.zeros(len(word), np.int64)
        depth = 0
        while n_active := starts.searchsorted(len(word) - depth):
            found, nodes = self.step(nodes[:n_active], word[starts[:n_active] + depth])
            starts = starts[found]
            node_labels = self.labels[nodes]
            depth = depth + 1
            longest[starts[node_labels != _NONE]] = node_labels[node_labels != _NONE]
        return longest


@dataclass(frozen=True)
class MergeAutomaton:
    """The automaton's transition tables, and a trie for matching labels against the symbols of a word."""

    token_of_label: np.ndarray
    length_of_label: np.ndarray
    target_of_label: np.ndarray
    missing_arc_bounds: np.ndarray
    trie: _Trie

    @classmethod
    def compile(cls, n_symbols: int, merges: Sequence[tuple[int, int]]) -> Self:
        """Build the automaton from BPE merges.

        Tokens below ``n_symbols`` are the base symbols. Merge i joins two earlier tokens into token ``n_symbols + i``.
        """
        sequences = [(symbol,) for symbol in range(n_symbols)]
        for left, right in merges:
            sequences.append(sequences[left] + sequences[right])
        label_by_token, subtree_ends = _assign_labels(n_symbols, merges)
        targets, bounds = _build_state_table(
            _build_target_states(n_symbols, merges, label_by_token, subtree_ends)
        )
        order = np.argsort(label_by_token).astype(np.int32)
        lengths = np.array(list(map(len, sequences)), np.int32)
        trie = _Trie.of(n_symbols, dict(zip(sequences, label_by_token, strict=True)))
        return cls(order, lengths[order], targets[order], bounds, trie)

    def has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Check whether each state has an outgoing arc with the given label. State ids are row offsets in the table."""
        return (
            np.searchsorted(self.missing_arc_bounds, states + labels, "right") & 1 == 0
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode each row of symbols as the tokens on its unique accepting path."""
        is_long = words.lengths > _LOCKSTEP_SYMBOLS
        if not is_long.any():
            return self._encode_together(words)
        tokens = self._encode_together(words.where(~is_long.repeat(words.lengths)))
        long_encodings = [self.walk(words[row]) for row in np.flatnonzero(is_long)]
        lengths = tokens.lengths.copy()
        lengths[is_long] = list(map(len, long_encodings))
        insert_positions = tokens.offsets[:-1][is_long].repeat(lengths[is_long])
        return Ragged.of_lengths(
            np.insert(tokens.values, insert_positions, np.concatenate(long_encodings)),
            lengths,
        )

    def walk(self, word: np.ndarray) -> np.ndarray:
        """Encode one word using greedy longest match with backtracking.

        Each prefix has only one accepting path, so no position is reached twice and the time is linear in word length.
        """
        longest = self.trie.longest_labels(word).data
        prefix_labels = self.trie.shorter.data
        lengths = self.length_of_label.data
        targets = self.target_of_label.data
        bounds = self.missing_arc_bounds.data
        path, pos, state = array("i"), 0, _START
        while pos < len(word):
            label = longest[pos]
            while label == _NONE or bisect_right(bounds, state + label) & 1:
                if label == _NONE:
                    label = path.pop()
                    pos = pos - lengths[label]
                    state = targets[path[-1]] if path else _START
                label = prefix_labels[label]
            path.append(label)
            pos, state = pos + lengths[label], targets[label]
        return self.token_of_label[np.array(path)]

    def _encode_together(self, words: Ragged) -> Ragged:
        labels = self._last_labels(words)
        is_token_end = np.zeros(len(labels), bool)
        starts = words.offsets[:-1]
        positions = words.offsets[1:] - 1
        while (is_active := positions >= starts).any():
            starts = starts[is_active]
            positions = positions[is_active]
            is_token_end[positions] = True
            positions = positions - self.length_of_label[labels[positions]]
        return Ragged(self.token_of_label[labels], words.offsets).where(is_token_end)

    def _last_labels(self, words: Ragged) -> np.ndarray:
        """Return the last label on the unique accepting path for every prefix of every word.

        All words advance in lockstep, one symbol per step. Each cursor tracks an automaton state and the trie node of
        a partially matched label.
        """
        labels = np.empty(len(words.values), np.int32)
        is_word_start = np.zeros(len(labels) + 1, bool)
        is_word_start[words.offsets] = True
        positions = np.flatnonzero(is_word_start[:-1])
        states = np.full(len(positions), _START, self.target_of_label.dtype)
        nodes = np.zeros(len(positions), np.int64)
        while positions.size:
            found, nodes = self.trie.step(nodes, words.values[positions])
            positions = positions[found]
            states = states[found]
            node_labels = self.trie.labels[nodes]
            accepted = np.flatnonzero(node_labels != _NONE)
            accepted = accepted[self.has_arc(states[accepted], node_labels[accepted])]
            labels[positions[accepted]] = node_labels[accepted]
            positions = np.concatenate([positions, positions[accepted]]) + 1
            active = np.flatnonzero(~is_word_start[positions])
            positions = positions[active]
            states = np.concatenate(
                [states, self.target_of_label[node_labels[accepted]]]
            )[active]
            nodes = np.concatenate([nodes, np.zeros_like(accepted)])[active]
        return labels


def _assign_labels(
    n_symbols: int, merges: Sequence[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's depth-first label and the exclusive end of its subtree's label range."""
    sizes = [1] * (n_symbols + len(merges))
    offsets = [0] * len(sizes)
    for token, (left, _) in reversed(list(enumerate(merges, n_symbols))):
        offsets[token] = sizes[left]
        sizes[left] += sizes[token]
    labels = np.cumulative_sum(sizes[:n_symbols], include_initial=True)[:-1].tolist()
    for token, (left, _) in enumerate(merges, n_symbols):
        labels.append(labels[left] + offsets[token])
    return labels, [label + size for label, size in zip(labels, sizes, strict=True)]


def _build_target_states(
    n_symbols: int,
    merges: Sequence[tuple[int, int]],
    labels: Sequence[int],
    subtree_ends: Sequence[int],
) -> list[array]:
    """Return the start state followed by each token's target state, as sorted bounds of excluded label ranges."""
    start = array("i")
    targets = [start] * n_symbols
    pending_ends = list(subtree_ends)
    unreachable = []
    for token, (left, right) in enumerate(merges, n_symbols):
        targets.append(targets[right])
        if bisect_right(targets[left], labels[right]) % 2:
            unreachable.append(token)
        else:
            targets[left] = _exclude_label_range(
                targets[left], labels[right], pending_ends[right]
            )
        pending_ends[left] = labels[token]
    states = [start, *targets]
    for token in _with_dependants(unreachable, n_symbols, merges):
        states = [
            _exclude_label_range(state, labels[token], labels[token] + 1)
            for state in states
        ]
    return states


def _with_dependants(
    tokens: Sequence[int], n_symbols: int, merges: Sequence[tuple[int, int]]
) -> set[int]:
    closure = set(tokens)
    for token, parts in enumerate(merges, n_symbols):
        if not closure.isdisjoint(parts):
            closure.add(token)
    return closure


def _exclude_label_range(state: array, low: int, high: int) -> array:
    """Return a copy of ``state`` that also excludes the labels in ``[low, high)``."""
    start = bisect_left(state, low)
    end = bisect_right(state, high)
    new_bounds = [
        bound for bound, index in ((low, start), (high, end)) if index % 2 == 0
    ]
    return state[:start] + array("i", new_bounds) + state[end:]


def _build_state_table(states: Sequence[array]) -> tuple[np.ndarray, np.ndarray]:
    """Return the target state ids and one sorted table of all bounds.

    ``states`` holds the start state followed by each token's target state.
    """
    row_length = len(states)
    unique_states = {id(state): state for state in states}
    index_type = np.int32 if len(unique_states) * row_length < 2**31 else np.int64
    state_ids = {
        key: index_type(row * row_length) for row, key in enumerate(unique_states)
    }
    bounds = np.concatenate(
        [
            np.array(state, index_type) + state_ids[key]
            for key, state in unique_states.items()
        ]
    )
    return np.array([state_ids[id(state)] for state in states[1:]]), bounds
