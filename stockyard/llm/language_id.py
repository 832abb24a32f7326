"""Language identification with a byte-level bidirectional GRU.

The network predicts a language distribution for every byte, and these are mean-pooled per document.
Texts are never truncated. By default, long texts are split into consecutive windows that are processed as a batch;
see `LanguageModel`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stockyard.llm import gru
from stockyard.llm.batches import map_texts, find_run_starts
from stockyard.llm.documents import balanced_sample, to_utf8_bytes

UNDETERMINED_LANGUAGE = "und"

_LETTER = r"\p{L}"
WINDOW_BYTES = 128
_BYTES_PER_PASS = 1 << 15
_TRAINING_BATCH_SIZE = 48


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose hidden state resets every `window_bytes`, by default the training sequence length.

    With None, each text is a single sequence. That is exact, but takes one time step per byte of the longest text.
    """

    languages: tuple[str, ...]
    weights: gru.Weights | None
    window_bytes: int | None = WINDOW_BYTES

    def pooled(
        self, texts: list[bytes]
    ) -> list[tuple[str, float, list[tuple[str, float]]]]:
        """Return each text's most likely language, its probability, and the probabilities of all languages."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probabilities in self._read(texts):
            np.add.at(sums, text_indices, probabilities.sum(axis=1).T)
        return [
            (
                self._verdict(row / row.sum())
                if row.any()
                else (UNDETERMINED_LANGUAGE, 0.0, [])
            )
            for row in sums
        ]

    def spans(self, texts: list[bytes]) -> Iterator[list[tuple[int, int, str]]]:
        """Yield, for each text, the spans of consecutive bytes with the same predicted language."""
        batch_labels = [
            probabilities.argmax(axis=0).T.ravel()
            for _, probabilities in self._read(texts)
        ]
        labels = np.concatenate([np.empty(0, int), *batch_labels])
        offset = 0
        width = self._width(texts)
        for text in texts:
            text_labels = labels[offset : offset + len(text)]
            boundaries = [*find_run_starts(text_labels).tolist(), len(text_labels)]
            yield [
                (start, end, self.languages[text_labels[start]])
                for start, end in pairwise(boundaries)
            ]
            offset += _window_count(text, width) * width

    def _verdict(
        self, probabilities: np.ndarray
    ) -> tuple[str, float, list[tuple[str, float]]]:
        return (
            self.languages[probabilities.argmax()],
            probabilities.max(),
            [*zip(self.languages, probabilities, strict=True)],
        )

    def _width(self, texts: list[bytes]) -> int:
        return self.window_bytes or max([1, *map(len, texts)])

    def _read(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run inference in batches of windows, yielding each window's text index and per-byte probabilities."""
        if self.weights is None:
            return
        width = self._width(texts)
        windows = _split_into_windows(texts, width)
        batch_size = max(_BYTES_PER_PASS // width, 1)
        text_indices = np.repeat(
            np.arange(len(texts)), [_window_count(text, width) for text in texts]
        )
        for start in range(0, len(windows), batch_size):
            batch_slice = slice(start, start + batch_size)
            yield text_indices[batch_slice], gru.probabilities(
                self.weights, windows[batch_slice].T
            )


def fit(
    docs: DataFrame,
    max_documents: int = 8000,
    window_bytes: int | None = WINDOW_BYTES,
    units: int = 16,
    updates: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on random windows from the full texts of up to `max_documents` rows.

    Rows with a null `lang` or no letters are skipped. If no rows remain, the returned model has no languages.
    """
    training_df = docs.filter(col("text").rlike(_LETTER)).select(
        "doc_id", "lang", to_utf8_bytes(col("text")).alias("text")
    )
    sample = balanced_sample(training_df, "lang", max_documents).collect()
    languages = tuple(sorted({row.lang for row in sample}))
    if not languages:
        return LanguageModel((), None)
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(units, len(languages), rng)
    texts_by_language = [
        [bytes(row.text) for row in sample if row.lang == language]
        for language in languages
    ]
    gru.train(
        weights,
        _generate_training_batches(texts_by_language, rng),
        np.linspace(0.03, 0.002, updates),
    )
    return LanguageModel(languages, weights, window_bytes)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `language` column, a struct of `lang`, its `score` and the `probabilities` of all languages.

    Texts that are null or contain no letters are labelled 'und' with score 0, as are all texts if the model has no
    languages. Ties go to the first language in code point order. All rows are preserved, including duplicates, and an
    empty corpus returns no rows.
    """
    text = when(col("text").rlike(_LETTER), col("text"))
    return_type = (
        "struct<lang: string, score: double, probabilities: map<string, double>>"
    )
    return docs.withColumn("language", map_texts(text, model.pooled, return_type))


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `language_spans`, which labels the whole text as UTF-8 byte ranges. A null text has no spans."""
    return_type = "array<struct<start: long, end: long, lang: string>>"
    return docs.withColumn(
        "language_spans", map_texts(col("text"), model.spans, return_type)
    )


def _generate_training_batches(
    texts_by_language: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def sample_window(texts: list[bytes]) -> bytes:
        text = texts[rng.integers(len(texts))]
        # Truncate some windows to mimic short texts and the final window of long ones.
        length = min(rng.integers(4, 4 * WINDOW_BYTES), WINDOW_BYTES, len(text))
        start = rng.integers(len(text) - length + 1)
        return text[start : start + length]

    while True:
        labels = rng.integers(len(texts_by_language), size=_TRAINING_BATCH_SIZE)
        sequences = _split_into_windows(
            [sample_window(texts_by_language[label]) for label in labels], WINDOW_BYTES
        ).T
        yield sequences, np.broadcast_to(labels, sequences.shape)


def _window_count(text: bytes, width: int) -> int:
    return -(-len(text) // width)


def _split_into_windows(texts: list[bytes], width: int) -> np.ndarray:
    padded = b"".join(
        text.ljust(_window_count(text, width) * width, bytes([gru.PAD]))
        for text in texts
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, width)
