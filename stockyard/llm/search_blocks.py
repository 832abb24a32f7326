"""Search index blocks: bounded groups of documents with their Bloom signatures and exact term frequencies."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockyard.llm import bloom_slices
from stockyard.llm.batches import ranges, find_run_starts

# `holders` is the block's document frequency for each `vocabulary` term. For each document in turn, `terms` stores
# its `n_distinct` term ids in ascending order and `counts` their frequencies, both packed as 32-bit integers.
SCHEMA = """doc_ids array<long>, lengths array<long>, vocabulary array<binary>, holders array<long>,
    n_distinct array<long>, terms binary, counts binary, shards array<struct<documents: int, bits: binary>>"""
NULL_ID_SENTINEL = 2**63 - 1

_TERM_BYTES = {*(ascii_letters + digits).encode(), *range(0x80, 0x100)}
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte in _TERM_BYTES else ord(" ") for byte in range(0x100)
).lower()
_POSTINGS_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    The saturation parameter k1 is given in tenths and the length normalisation parameter b in percent.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def damping(self, lengths: list[int], n_documents: int, n_terms: int) -> np.ndarray:
        norms = [
            100 - self.b_percent + self.b_percent * length * n_documents // n_terms
            for length in lengths
        ]
        return self.k1_tenths * np.array(norms)

    @staticmethod
    def saturation(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, which is at most one million and non-decreasing in the count."""
        return 1_000_000_000 * counts // np.maximum(1000 * counts + damping, 1)


def terms(text: bytes) -> list[bytes]:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def encode(
    doc_ids: np.ndarray, texts: list[bytes], bits_per_entry: float
) -> Iterator[list[list]]:
    """Encode the documents that have terms as one `SCHEMA` row in columnar form. Yield nothing if there are none."""
    term_lists = pa.array(map(terms, texts), pa.list_(pa.binary()), size=len(texts))
    lengths = term_lists.value_lengths().to_numpy()
    encoded_terms = term_lists.flatten().dictionary_encode()
    doc_ids = doc_ids[lengths > 0]
    lengths = lengths[lengths > 0].astype(np.int64)
    vocabulary = encoded_terms.dictionary
    if not len(doc_ids):
        return
    occurrences = np.sort(
        np.repeat(np.arange(len(doc_ids)), lengths) << 32
        | encoded_terms.indices.to_numpy()
    )
    starts = find_run_starts(occurrences)
    doc_idx, term_ids = occurrences[starts] >> 32, occurrences[starts].astype("<i4")
    counts = np.diff(starts, append=len(occurrences)).astype("<i4")

    widths = bloom_slices.compute_signature_widths(
        counts, doc_idx, len(doc_ids), bits_per_entry
    )
    by_width = np.argsort(widths, kind="stable")
    n_distinct = np.bincount(doc_idx)[by_width]
    entry_idx = ranges(np.searchsorted(doc_idx, by_width), n_distinct)
    doc_idx, term_ids, counts = (
        np.repeat(np.arange(len(doc_ids)), n_distinct),
        term_ids[entry_idx],
        counts[entry_idx],
    )
    shards = bloom_slices.build_shards(
        _hashes(vocabulary)[term_ids], counts, doc_idx, widths[by_width]
    )
    row = (
        doc_ids[by_width],
        lengths[by_width],
        vocabulary.to_numpy(False),
        np.bincount(term_ids),
        n_distinct,
    )
    yield [[value] for value in (*row, term_ids.tobytes(), counts.tobytes(), [*shards])]


class TopKRanker:
    """Track the top `size` documents per query across the blocks that a task processes.

    `postings` holds the `weight` of each (`query`, `term`) pair and must be sorted by query.
    """

    def __init__(self, postings: pa.Table, size: int):
        self._queries, self._query = np.unique(
            postings["query"].to_numpy(), return_inverse=True
        )
        encoded = postings["term"].combine_chunks().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._term = encoded.indices.to_numpy()
        self._hashes = _hashes(encoded.dictionary)
        self._weight = postings["weight"].to_numpy()
        self._size = size
        self._parts = [
            slice(start, start + _POSTINGS_BATCH_SIZE)
            for start in range(0, len(postings), _POSTINGS_BATCH_SIZE)
        ]
        self._best = np.empty((3, 0), np.int64)
        # Pruning threshold: the score and id of each query's k-th result, once it has k results.
        self._last_score, self._last_id = np.ones(
            len(self._queries), np.int64
        ), np.full(len(self._queries), NULL_ID_SENTINEL)
        self.rescored = 0

    def add(self, block: pa.StructScalar, damping: np.ndarray) -> None:
        """Score a block and update the top-k results.

        Documents with the highest upper bounds are scored first, which raises the threshold and prunes most others.
        """
        doc_ids = block["doc_ids"].values.to_numpy()
        bounds = self.upper_bounds(block, damping)
        k = min(self._size, len(doc_ids))
        has_top_bound = bounds >= np.partition(bounds, -k, axis=1)[:, -k, None]
        lookup_counts = self._counter(block)
        for pass_mask in (has_top_bound, ~has_top_bound):
            is_candidate = pass_mask & self._may_place(bounds, doc_ids)
            scores = self._exact_scores(is_candidate, lookup_counts, damping)
            query_idx, doc_idx = np.nonzero(
                is_candidate & self._may_place(scores, doc_ids)
            )
            self._merge(
                np.stack([query_idx, scores[query_idx, doc_idx], doc_ids[doc_idx]])
            )
            self.rescored += np.count_nonzero(is_candidate)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, score and document id of each top-k result."""
        query_idx, scores, doc_ids = self._best
        return self._queries[query_idx], scores, doc_ids

    def upper_bounds(self, block: pa.StructScalar, damping: np.ndarray) -> np.ndarray:
        """Compute a score upper bound per query and document from the signatures alone.

        The bound assumes that every term has the maximum count of its term frequency tier.
        """
        shards = [
            (shard["documents"], shard["bits"]) for shard in block["shards"].as_py()
        ]
        lengths = block["lengths"].values.to_numpy()
        max_counts = np.column_stack(
            [
                np.tile(
                    np.subtract(bloom_slices.TERM_FREQUENCY_TIERS, 1), (len(lengths), 1)
                ),
                lengths,
            ]
        )
        tier_bounds = Bm25.saturation(max_counts, damping[:, None])
        row_offsets = np.arange(len(lengths)) * tier_bounds.shape[1]
        bounds = np.zeros((len(self._queries), len(lengths)), np.int64)
        for batch in self._parts:
            term_ids, term_idx = np.unique(self._term[batch], return_inverse=True)
            term_bounds = tier_bounds.take(
                row_offsets
                + bloom_slices.count_matching_tiers(shards, self._hashes[term_ids])
            )
            queries = self._query[batch]
            weights = self._weight[batch]
            for start, end in pairwise([*find_run_starts(queries), len(queries)]):
                bounds[queries[start]] += (
                    weights[start:end] @ term_bounds[term_idx[start:end]]
                )
        return bounds

    def _counter(
        self, block: pa.StructScalar
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a function that looks up the frequencies of query terms in the block's documents."""
        query_term_ids = (
            pc.index_in(block["vocabulary"].values, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        block_term_ids = np.full(len(self._vocabulary), len(query_term_ids))
        block_term_ids[query_term_ids[query_term_ids >= 0]] = np.flatnonzero(
            query_term_ids >= 0
        )
        n_distinct = block["n_distinct"].values.to_numpy()
        term_ids, counts = (
            np.frombuffer(block[name].as_buffer(), "<i4")
            for name in ("terms", "counts")
        )
        entry_keys = np.repeat(np.arange(len(n_distinct)) << 32, n_distinct) | term_ids

        def lookup_counts(term_idx: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
            lookup_keys = doc_idx << 32 | block_term_ids[term_idx]
            entry_idx = np.searchsorted(entry_keys, lookup_keys).clip(
                max=len(entry_keys) - 1
            )
            return np.where(
                entry_keys[entry_idx] == lookup_keys, counts[entry_idx], 0
            ).astype(np.int64)

        return lookup_counts

    def _exact_scores(
        self, is_candidate: np.ndarray, lookup_counts: Callable, damping: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(is_candidate.shape, np.int64)
        for batch in self._parts:
            queries = self._query[batch]
            doc_idx, query_offsets = np.nonzero(
                is_candidate[queries[0] : queries[-1] + 1].T
            )
            starts, ends = (
                np.searchsorted(queries, query_offsets + queries[0], side)
                for side in ("left", "right")
            )
            posting_idx = batch.start + ranges(starts, ends - starts)
            doc_idx = np.repeat(doc_idx, ends - starts)
            term_scores = self._weight[posting_idx] * Bm25.saturation(
                lookup_counts(self._term[posting_idx], doc_idx), damping[doc_idx]
            )
            np.add.at(
                scores.ravel(),
                self._query[posting_idx] * scores.shape[1] + doc_idx,
                term_scores,
            )
        return scores

    def _may_place(self, scores: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return scores + (doc_ids <= self._last_id[:, None]) > self._last_score[:, None]

    def _merge(self, candidates: np.ndarray) -> None:
        query_idx, scores, doc_ids = merged = np.hstack([self._best, candidates])
        query_idx, scores, doc_ids = merged = merged[
            :, np.lexsort((doc_ids, -scores, query_idx))
        ]
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        self._best, is_kth = merged[:, rank <= self._size], rank == self._size
        self._last_score[query_idx[is_kth]], self._last_id[query_idx[is_kth]] = (
            scores[is_kth],
            doc_ids[is_kth],
        )


def _hashes(vocabulary: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )
