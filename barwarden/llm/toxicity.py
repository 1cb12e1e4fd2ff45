"""Toxicity scoring with a hierarchical bidirectional GRU and attention pooling over a text's sliding windows.

The character-level network encodes each word from character embeddings that include the preceding context. The
word-level network encodes each window, representing a word as its embedding concatenated with its character encoding.
Both training and scoring take the maximum over a text's windows, so document-level labels are sufficient and long
texts do not dilute a toxic passage.

A few hundred such labels are too few to identify toxic words by gradient descent alone, so the embeddings are
pretrained with a shallow noisy-OR model and then fine-tuned jointly with both networks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.llm.corpus import select_id_and_text, sample_labelled_docs
from barwarden.llm.logistic import prior_log_odds, sigmoid
from barwarden.llm.ragged import (
    Ragged,
    find_runs,
    hash_spans,
    concat_ranges,
    row_blocks,
    splitmix64,
    text_blocks,
)
from barwarden.llm.recurrent import Adam, AttentiveGru
from barwarden.session import register_pickle_by_value
from barwarden.storage.workspace import materialise

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_BYTES = 16
_CONTEXT_BYTES = 8
_MAX_VOCABULARY = 1 << 17
_EMBEDDING_SIZE = 4
_PRETRAINING_ROUNDS = 20
# A feature found in n toxic texts gets a pseudo-count of non-toxic texts equal to this value divided by n squared.
_PRETRAINING_SMOOTHING = 64
_PRETRAINED_SCALE = 4
_BLOCK_BYTES = 2 << 20
_TIMESTEPS_PER_BATCH = 1 << 15
# Marks an out-of-vocabulary feature (as an embedding index) or window padding (as a word ID). Both map to zero vectors.
_PADDING_INDEX = -1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most ``max_rows`` labelled documents, skipping any that would exceed the ``max_bytes`` budget."""

    max_rows: int = 8000
    max_bytes: int = 32 << 20
    window_words: int = 48
    stride_words: int = 36
    units: int = 8
    character_units: int = 4
    steps: int = 480
    documents_per_label: int = 12
    learning_rate: float = 0.03
    embedding_rate: float = 0.03
    label_smoothing: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "the stride must be positive and no longer than the window, or words would be skipped"
            )


@dataclass(frozen=True)
class _TokenizedTexts:
    """Texts encoded as word IDs, with hashed word and character features for each distinct word.

    A character feature hashes the byte n-gram ending at that character and marks whether it ends the word. Words
    longer than 16 bytes are split into several tokens.
    """

    numbers: Ragged
    features: np.ndarray
    characters: Ragged

    @classmethod
    def of(cls, texts: Ragged) -> Self:
        runs, run_lengths = find_runs(texts, _SEPARATORS)
        n_parts = -(-run_lengths // _WORD_BYTES)
        parts = Ragged.of_lengths(_WORD_BYTES * concat_ranges(0, n_parts), n_parts)
        starts = runs.values.repeat(n_parts) + parts.values
        lengths = np.minimum(run_lengths.repeat(n_parts) - parts.values, _WORD_BYTES)
        encoded = pa.array(
            hash_spans(texts.values, starts, lengths)
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))
        lengths = lengths[word_positions]
        widths = np.minimum(concat_ranges(1, lengths), _CONTEXT_BYTES)
        ngram_hashes = hash_spans(
            texts.values,
            concat_ranges(starts[word_positions] + 1, lengths) - widths,
            widths,
        )
        word_ends = lengths.cumsum() - 1
        ngram_hashes[word_ends] = ~ngram_hashes[word_ends]
        ids_by_text = Ragged(word_ids, parts.offsets[runs.offsets])
        return cls(
            ids_by_text, splitmix64(hashes), Ragged.of_lengths(ngram_hashes, lengths)
        )

    def features_of(self, word_ids: np.ndarray) -> np.ndarray:
        starts = self.characters.offsets[word_ids]
        positions = concat_ranges(
            starts, self.characters.offsets[word_ids + 1] - starts
        )
        return np.union1d(self.features[word_ids], self.characters.values[positions])

    def embedding_rows(self, vocabulary: pd.Index) -> np.ndarray:
        """Return each distinct word's embedding row index, followed by the indices for its characters."""
        rows = np.full((len(self.features), 1 + _WORD_BYTES), _PADDING_INDEX, np.int32)
        rows[:, 0] = vocabulary.get_indexer(self.features)
        is_character = np.arange(_WORD_BYTES) < self.characters.lengths[:, None]
        rows[:, 1:][is_character] = vocabulary.get_indexer(self.characters.values)
        return rows


@dataclass(frozen=True)
class ToxicityModel:
    """Character- and word-level networks, with embeddings for a bounded vocabulary of word and character features."""

    settings: ToxicitySettings
    over_characters: AttentiveGru
    over_words: AttentiveGru
    vocabulary: pd.Index
    embeddings: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Train deterministically on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``).

        Null labels are ignored. If either class is absent, every text with words scores the smoothed positive rate.
        """
        sample = sample_labelled_docs(docs, labels, settings.max_rows).withColumn(
            "text", F.lower("text")
        )
        sample = materialise(
            sample.withColumn("n_bytes", F.octet_length("text")), "toxicity-sample"
        )
        remaining_bytes = settings.max_bytes
        skipped_draws = []
        for draw, n_bytes in sorted(sample.select("draw", "n_bytes").collect()):
            if n_bytes <= remaining_bytes:
                remaining_bytes -= n_bytes
            else:
                skipped_draws.append(draw)
        table = (
            sample.where(~F.col("draw").isin(skipped_draws)).toArrow().sort_by("draw")
        )
        return cls.train(
            table["text"].combine_chunks(), table["label"].to_numpy(), settings
        )

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
    ) -> Self:
        """Train on in-memory, lower-case texts."""
        rng = np.random.default_rng(settings.seed)
        train_indices, features = _deduplicate_examples(texts, labels)
        texts = texts.take(train_indices)
        labels = labels[train_indices]
        model = cls(
            settings,
            AttentiveGru.initial(
                _EMBEDDING_SIZE + 1, settings.character_units, _EMBEDDING_SIZE, rng
            ),
            AttentiveGru.initial(2 * _EMBEDDING_SIZE + 1, settings.units, 1, rng),
            *_pretrain_embeddings(features, labels),
        )
        if len(np.unique(labels)) == 2:
            model._descend(texts, labels, rng)
        else:
            model.over_words.weights["output"][:] = 0
        # Training batches are class-balanced, so add the class prior to the bias.
        model.over_words.weights["bias"] += prior_log_odds(labels)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and ``n_windows`` for every input row.

        Texts are never truncated. Null texts and texts without words have no windows and score 0. Duplicate rows and
        rows with a null ``doc_id`` are preserved, other columns are ignored, and empty input gives empty output.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, texts in text_blocks(batches, _BLOCK_BYTES):
                scores, n_windows = self.score_texts(texts)
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "score": scores, "n_windows": n_windows}
                )

        register_pickle_by_value()
        lowercased = select_id_and_text(docs).withColumn("text", F.lower("text"))
        return lowercased.mapInArrow(
            score_batches, "doc_id long, score double, n_windows long"
        )

    def score_texts(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and window count for each in-memory, lower-case text."""
        tokenized = _TokenizedTexts.of(texts)
        windows = self._windows(tokenized.numbers)
        scores = sigmoid(
            self._log_odds(
                tokenized.embedding_rows(self.vocabulary), windows.values
            ).astype(np.float64)
        )
        return windows.reduce(np.maximum, scores), windows.lengths

    def _windows(self, word_ids: Ragged) -> Ragged:
        """Split each text into sliding windows of word IDs. The last aligns with the end; short texts are padded."""
        width = self.settings.window_words
        stride = self.settings.stride_words
        lengths = word_ids.lengths
        last_starts = (lengths - width).clip(0)
        n_windows = (1 + (last_starts + stride - 1) // stride) * (lengths > 0)
        text_ids = np.repeat(np.arange(len(lengths)), n_windows)
        starts = word_ids.offsets[text_ids] + np.minimum(
            concat_ranges(0, n_windows) * stride, last_starts[text_ids]
        )
        positions = starts[:, None] + np.arange(width)
        is_word = positions < word_ids.offsets[text_ids + 1, None]
        return Ragged.of_lengths(
            np.where(
                is_word, word_ids.values.take(positions, mode="clip"), _PADDING_INDEX
            ),
            n_windows,
        )

    def _log_odds(self, rows: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return each window's log-odds, running the character-level network only once per distinct word."""
        char_encodings = _run_network(
            self.over_characters, self.embeddings, rows[:, 1:]
        )
        return _run_network(
            self.over_words, self._word_vectors(rows, char_encodings), windows
        )[:, 0]

    def _word_vectors(self, rows: np.ndarray, char_encodings: np.ndarray) -> np.ndarray:
        return np.pad(
            np.hstack([self.embeddings[rows[:, 0]], char_encodings]), [(0, 1), (0, 0)]
        )

    def _descend(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the logistic loss of each document's highest-scoring window, using class-balanced batches.

        Every other step selects the window by embedding score instead. Otherwise the network would only train on
        windows it already recognises as toxic.
        """
        settings = self.settings
        optimisers = [Adam(self.over_characters.weights), Adam(self.over_words.weights)]
        smoothed_labels = np.float32(
            [settings.label_smoothing, 1 - settings.label_smoothing]
        )
        targets = smoothed_labels.repeat(settings.documents_per_label)
        for step in range(settings.steps):
            sampled = [
                rng.choice(
                    np.flatnonzero(labels == label), settings.documents_per_label
                )
                for label in (0, 1)
            ]
            tokenized = _TokenizedTexts.of(
                Ragged.of_texts(texts.take(np.concatenate(sampled)))
            )
            rows = tokenized.embedding_rows(self.vocabulary)
            windows = self._windows(tokenized.numbers)
            if step % 2:
                window_scores = self._log_odds(rows, windows.values)
            else:
                window_scores = np.append(self.embeddings[rows, 0].max(axis=1), 0)[
                    windows.values
                ].sum(axis=1)
            top_windows = windows.values[
                np.lexsort((-window_scores, windows.row_numbers()))[
                    windows.offsets[:-1]
                ]
            ]
            self._learn(
                rows, top_windows, targets, optimisers, pace=1 - step / settings.steps
            )

    def _learn(
        self,
        rows: np.ndarray,
        windows: np.ndarray,
        targets: np.ndarray,
        optimisers: list[Adam],
        pace: float,
    ) -> None:
        """Run one training step on both networks, scaling the learning rates by ``pace``.

        Embeddings are updated with plain SGD, so those of rare words barely change.
        """
        is_word = windows != _PADDING_INDEX
        rows = rows[windows[is_word]]
        positions = np.where(
            is_word, is_word.cumsum().reshape(windows.shape) - 1, _PADDING_INDEX
        )
        char_pass = self.over_characters.forward(
            _build_input_sequences(self.embeddings, rows[:, 1:]), for_training=True
        )
        word_pass = self.over_words.forward(
            _build_input_sequences(
                self._word_vectors(rows, char_pass.results.T), positions
            ),
            for_training=True,
        )
        word_gradients, d_words = self.over_words.backward(
            word_pass, (sigmoid(word_pass.results) - targets) / len(targets)
        )
        d_word_embeddings, d_char_encodings = np.split(
            d_words.transpose(2, 0, 1)[is_word, :-1], 2, axis=1
        )
        char_gradients, d_chars = self.over_characters.backward(
            char_pass, d_char_encodings.T
        )
        for optimiser, gradients in zip(
            optimisers, (char_gradients, word_gradients), strict=True
        ):
            optimiser.step(gradients, self.settings.learning_rate * pace)
        d_embeddings = np.concatenate(
            [d_word_embeddings[:, None], d_chars.transpose(2, 0, 1)[..., :-1]], axis=1
        )
        in_vocabulary = rows != _PADDING_INDEX
        np.add.at(
            self.embeddings,
            rows[in_vocabulary],
            -self.settings.embedding_rate * pace * d_embeddings[in_vocabulary],
        )


def _build_input_sequences(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather vectors by index into a (timestep, feature, batch) array, with a constant bias input for the gates."""
    sequences = np.ones(
        (indices.shape[1], vectors.shape[1] + 1, len(indices)), vectors.dtype
    )
    sequences[:, :-1] = vectors.take(indices.T, axis=0).mT
    return sequences


def _run_network(
    network: AttentiveGru, vectors: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    results = np.empty((len(indices), len(network.weights["bias"])), np.float32)
    batch_size = max(_TIMESTEPS_PER_BATCH // indices.shape[1], 1)
    for start in range(0, len(indices), batch_size):
        batch = slice(start, start + batch_size)
        results[batch] = network.forward(
            _build_input_sequences(vectors, indices[batch])
        ).results.T
    return results


def _deduplicate_examples(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the indices of the rows to train on and the distinct features of each.

    Drops texts without words, and near-duplicates with the same label and the same lowest or highest word hashes.
    Without deduplication, every rare word in a frequently copied toxic text would appear toxic.
    """
    seen, train_indices, features = set(), [], []
    for rows in row_blocks(Ragged.of_texts(texts).offsets, _BLOCK_BYTES):
        tokenized = _TokenizedTexts.of(Ragged.of_texts(texts[rows]))
        for row, label in enumerate(labels[rows]):
            word_ids = np.unique(tokenized.numbers[row])
            hashes = np.sort(tokenized.features[word_ids])
            signatures = {(label, hashes[:8].tobytes()), (label, hashes[-8:].tobytes())}
            if word_ids.size and seen.isdisjoint(signatures):
                train_indices.append(rows.start + row)
                features.append(tokenized.features_of(word_ids))
            seen |= signatures
    return np.array(train_indices, np.int64), features


def _pretrain_embeddings(
    features: list[np.ndarray], labels: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the vocabulary of features found in multiple toxic texts and their pretrained embeddings.

    The first embedding component reflects the feature's toxicity rate under a noisy-OR model. Expectation-maximisation
    apportions responsibility for each toxic text among its features. Rare features may occur in toxic texts by chance,
    so they are smoothed with non-toxic pseudo-counts.
    """
    toxic_docs = [
        doc_features
        for doc_features, label in zip(features, labels, strict=True)
        if label
    ]
    toxic_features = Ragged.of_lengths(
        np.concatenate([np.empty(0, np.uint64), *toxic_docs]),
        list(map(len, toxic_docs)),
    )
    candidates, n_toxic = np.unique(toxic_features.values, return_counts=True)
    most_frequent = np.argsort(-n_toxic, kind="stable")[
        : min(np.count_nonzero(n_toxic > 1), _MAX_VOCABULARY)
    ]
    vocabulary = pd.Index(candidates[most_frequent])
    n_texts = _PRETRAINING_SMOOTHING / np.append(n_toxic[most_frequent], 1) ** 2
    for doc_features in features:
        n_texts[vocabulary.get_indexer(doc_features)] += 1
    rows = Ragged(vocabulary.get_indexer(toxic_features.values), toxic_features.offsets)
    rows = rows.where(rows.values != _PADDING_INDEX)
    rates = np.full(len(n_texts), 1e-3)
    background_rate = 1e-2
    for _ in range(_PRETRAINING_ROUNDS):
        inverse_probs = -1 / np.expm1(
            -background_rate - rows.reduce(np.add, rates[rows.values])
        )
        expected_counts = rates * np.bincount(
            rows.values, inverse_probs.repeat(rows.lengths), len(rates)
        )
        rates = expected_counts / n_texts
    embeddings = np.zeros((len(rates), _EMBEDDING_SIZE), np.float32)
    embeddings[:, 0] = _PRETRAINED_SCALE * np.sqrt(rates)
    return vocabulary, embeddings
