"""Toxicity scoring that is robust to obfuscated spelling.

Texts are deobfuscated first (see `deobfuscation`). The classifier's features are character n-grams that are far more
frequent in toxic documents than in clean ones. Each passage is scored by the features it contains, and a text gets
its maximum passage score. As a result, surrounding benign text cannot dilute an insult, and incidental matches that
are far apart in a long text do not accumulate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from stockyard.llm import deobfuscation
from stockyard.llm.batches import (
    chunk_texts,
    map_batches,
    map_texts,
    ranges,
    find_run_starts,
)
from stockyard.llm.deobfuscation import Alphabet, Deobfuscator
from stockyard.llm.documents import balanced_sample, to_utf8_bytes
from stockyard.session import scratch_tables

DEFAULT_THRESHOLD = 0.7
PASSAGE_CHARS = 1000

_NGRAM_LENGTHS = (4, 5, 6)
_ODD_MULTIPLIER = 0x9E3779B1
_PREFILTER_BITS = 18
# Feature selection counts an n-gram once per segment of this length, so that repetition alone cannot get it selected.
_SEGMENT_CHARS = 250
# Distinct features are stronger evidence than repeats, so a repeat within a passage gets this fraction of its weight.
REPEAT_WEIGHT = 0.25
# Weights are quantized to multiples of this, so that sums are exact regardless of the other texts in the batch.
_WEIGHT_QUANTIZATION_STEP = 2.0**-16


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier. `cues` holds the sorted n-gram feature hashes, aligned with `weights`."""

    deobfuscator: Deobfuscator
    cues: np.ndarray
    weights: np.ndarray
    bias: float
    passage_chars: int

    def scores(self, texts: list[bytes]) -> np.ndarray:
        passages = _CandidatePassages(
            *find_features(self.deobfuscator, self.cues, texts), self.passage_chars
        )
        text_idx, feature_idx, feature_values = passages.worst(self.weights)
        return _sigmoid(
            self.bias
            + np.bincount(
                text_idx, self.weights[feature_idx] * feature_values, len(texts)
            )
        )


class _CandidatePassages:
    """Sliding windows of `passage_chars` characters that start at a feature. No other window can score higher."""

    def __init__(
        self,
        text: np.ndarray,
        position: np.ndarray,
        feature_idx: np.ndarray,
        passage_chars: int,
    ):
        keys = text << 40 | position
        by_feature = np.argsort(feature_idx, kind="stable")
        self._text = text
        self._cue = feature_idx
        self._previous = np.full(len(feature_idx), -1)
        self._previous[by_feature[1:]] = np.where(
            np.diff(feature_idx[by_feature]) == 0, by_feature[:-1], -1
        )
        self._first = np.searchsorted(keys, keys - passage_chars, "right")
        self._end = np.searchsorted(keys, keys + passage_chars)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, feature index and value of each match in every text's highest-scoring passage."""
        match_weights = weights[self._cue]
        text_starts = find_run_starts(self._text)
        # Score deltas between consecutive windows: a match enters at the repeat weight, rises to full weight once the
        # previous match of the same feature has left the window, and is subtracted when it leaves.
        deltas = (
            REPEAT_WEIGHT * np.bincount(self._first, match_weights, len(match_weights))
            - np.append(0, match_weights)[:-1]
        )
        deltas += (1 - REPEAT_WEIGHT) * np.bincount(
            np.maximum(self._first, self._previous + 1),
            match_weights,
            len(match_weights),
        )
        top_starts = np.lexsort((-np.cumsum(deltas), self._text))[text_starts]
        sizes = self._end[top_starts] - top_starts
        match_idx = ranges(top_starts, sizes)
        is_repeat = self._previous[match_idx] >= np.repeat(top_starts, sizes)
        return (
            self._text[match_idx],
            self._cue[match_idx],
            np.where(is_repeat, REPEAT_WEIGHT, 1),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_features: int = 2000,
    passage_chars: int = PASSAGE_CHARS,
) -> ToxicityModel:
    """Fit the deobfuscator on all of `docs` and the classifier on at most `max_examples` labeled documents.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Null ids and labels are ignored, and an id with conflicting
    labels counts as toxic. Without toxic examples no features are learned, and every score is far below the threshold.
    The model uses at most `max_features` n-grams, ranked by lift.
    """
    deobfuscator = deobfuscation.fit(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with scratch_tables(docs.sparkSession) as checkpoint:
        sampled_labels = broadcast(
            balanced_sample(checkpoint(doc_labels), "toxic", max_examples)
        )
        examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = checkpoint(
            examples.groupBy("doc_id", "toxic").agg(
                to_utf8_bytes(F.min("text")).alias("text")
            )
        )
        features = _select_features(
            checkpoint(_count_ngrams(examples, deobfuscator)), max_features
        )

        def featurize(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            text_idx, positions, feature_idx = find_features(
                deobfuscator, features, texts
            )
            boundaries = np.searchsorted(text_idx, np.arange(1, len(texts)))
            return zip(
                np.split(positions, boundaries),
                np.split(feature_idx, boundaries),
                strict=True,
            )

        matches = map_texts(
            col("text"), featurize, "struct<position: array<long>, cue: array<long>>"
        )
        table = (
            examples.select("doc_id", "toxic", matches.alias("found"))
            .toArrow()
            .flatten()
            .sort_by("doc_id")
        )
    return ToxicityModel(
        deobfuscator,
        features,
        *_fit_logistic_regression(table, len(features), passage_chars),
        passage_chars,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `toxicity`, a score from 0 to 1 computed from the row's full text alone.

    Null and empty texts get the minimum possible score. All rows are kept, and an empty corpus returns no rows.
    """
    return docs.withColumn("toxicity", map_texts(col("text"), model.scores, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and including duplicates."""
    return docs.filter(map_texts(col("text"), model.scores, "double") < threshold)


def _extract_ngrams(
    alphabet: Alphabet,
    code_points: np.ndarray,
    separators: np.ndarray,
    prefilter: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the text index, position and hash of each n-gram whose hash passes the prefilter, sorted by position.

    An n-gram lies within one deobfuscated word and may include the word boundaries as spaces.
    """
    is_letter = alphabet.is_letter(code_points)
    code_points = ((code_points - ord(" ")) * is_letter + ord(" ")).astype(np.uint32)
    hashes = code_points * _ODD_MULTIPLIER
    in_word = np.ones(len(code_points), bool)
    matches = []
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _ODD_MULTIPLIER
        in_word = (
            in_word[:-1] & is_letter[length - 2 : -1] if length > 2 else in_word[:-1]
        )
        if length in _NGRAM_LENGTHS:
            starts = np.flatnonzero(
                in_word & prefilter.take(hashes >> 32 - _PREFILTER_BITS)
            )
            matches.append(starts << 32 | hashes[starts])
    ngrams = np.sort(np.concatenate(matches), kind="stable")
    return (
        np.searchsorted(separators, ngrams >> 32) - 1,
        ngrams >> 32,
        ngrams & 0xFFFFFFFF,
    )


def find_features(
    deobfuscator: Deobfuscator, features: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, ...]:
    """Return the text index, position in the deobfuscated texts and feature index of each match, sorted by position."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[features >> 32 - _PREFILTER_BITS] = True
    code_points, separators = deobfuscator.decode(texts)
    text_idx, positions, ngrams = _extract_ngrams(
        deobfuscator.alphabet, code_points, separators, prefilter
    )
    is_feature = np.isin(ngrams, features)
    return (
        text_idx[is_feature],
        positions[is_feature],
        np.searchsorted(features, ngrams[is_feature]),
    )


def _count_ngrams(examples: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Count the toxic segments, clean segments and toxic examples that contain each n-gram (`piece`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        accept_all = np.ones(1 << _PREFILTER_BITS, bool)
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            partial_counts = []
            for texts in chunk_texts(batch["text"]):
                code_points, separators = deobfuscator.decode(texts)
                text_idx, positions, ngrams = _extract_ngrams(
                    deobfuscator.alphabet, code_points, separators, accept_all
                )
                segment_keys = np.sort(
                    ngrams << 31
                    | positions - (positions - separators[text_idx]) % _SEGMENT_CHARS
                )
                segment_keys = segment_keys[find_run_starts(segment_keys)]
                ngrams = segment_keys >> 31
                text_idx = (
                    np.searchsorted(separators, segment_keys & 2**31 - 1, "right") - 1
                )
                starts = find_run_starts(ngrams << 31 | text_idx)
                text_idx = text_idx[starts]
                ngrams = ngrams[starts]
                n_segments = np.diff(starts, append=len(segment_keys))
                is_toxic = labels[text_idx]
                labels = labels[len(texts) :]
                partial_counts.append(
                    _sum_by_key(
                        np.column_stack(
                            [
                                ngrams,
                                n_segments * is_toxic,
                                n_segments * ~is_toxic,
                                is_toxic,
                            ]
                        )
                    )
                )
            yield _sum_by_key(np.concatenate(partial_counts)).T

    counts = map_batches(
        examples,
        count_partition,
        "piece long, in_toxic long, in_clean long, toxic_examples long",
    )
    return counts.groupBy("piece").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )


def _sum_by_key(rows: np.ndarray) -> np.ndarray:
    """Group rows by the first column and sum the remaining columns."""
    rows = rows[np.argsort(rows[:, 0])]
    starts = find_run_starts(rows[:, 0])
    return np.column_stack([rows[starts, 0], np.add.reduceat(rows[:, 1:], starts)])


def _select_features(
    counts: DataFrame, max_features: int, min_lift: float = 6.0
) -> np.ndarray:
    """Return the sorted hashes of the n-grams with the highest lift in toxic examples relative to clean ones."""
    toxic_total, clean_total = (
        counts.select(F.sum("in_toxic"), F.sum("in_clean")).fillna(0).first()
    )
    lift = (col("in_toxic") + 1) / (
        col("in_clean") * (toxic_total / max(clean_total, 1)) + 1
    )
    candidates = counts.filter((col("toxic_examples") > 1) & (lift >= min_lift))
    return np.sort(
        candidates.orderBy(lift.desc(), "piece")
        .limit(max_features)
        .toArrow()["piece"]
        .to_numpy()
    )


def _fit_logistic_regression(
    examples: pa.Table,
    n_features: int,
    passage_chars: int,
    l2_penalty: float = 0.02,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on each example's highest-scoring passage using AdaGrad.

    Classes are balanced, and weights are non-negative and L2-regularized.
    """
    positions, features = (
        examples[f"found.{name}"].combine_chunks() for name in ("position", "cue")
    )
    matches = (
        array.to_numpy()
        for array in (
            features.value_parent_indices(),
            positions.flatten(),
            features.flatten(),
        )
    )
    passages = _CandidatePassages(*matches, passage_chars)
    labels = examples["toxic"].to_numpy().astype(bool)
    sample_weights = np.where(labels, max((~labels).sum() / max(labels.sum(), 1), 1), 1)
    parameters = np.append(np.zeros(n_features), -3.0)
    squared_gradient_sums = np.full(n_features + 1, 1e-12)
    for step in range(steps):
        # Weight updates shrink over time, so the highest-scoring passages are recomputed at growing intervals.
        if math.isqrt(step) ** 2 == step:
            example_idx, feature_idx, feature_values = passages.worst(parameters)
        errors = (
            _sigmoid(
                parameters[-1]
                + np.bincount(
                    example_idx, parameters[feature_idx] * feature_values, len(labels)
                )
            )
            - labels
        )
        errors *= sample_weights
        weight_gradient = (
            np.bincount(feature_idx, errors[example_idx] * feature_values, n_features)
            + l2_penalty * parameters[:-1]
        )
        gradient = np.append(weight_gradient, errors.sum())
        squared_gradient_sums += gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_gradient_sums)
        # Cap the bias at 0 so that a text without features is never classified as toxic, even if all examples are.
        parameters[:-1], parameters[-1] = parameters[:-1].clip(min=0), min(
            parameters[-1], 0
        )
    return np.round(
        parameters[:-1] / _WEIGHT_QUANTIZATION_STEP
    ) * _WEIGHT_QUANTIZATION_STEP, float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
