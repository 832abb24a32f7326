"""Detect overlap between training documents and benchmark items using seed-and-extend matching.

Both sides are winnowed and joined on their fingerprints. Each seed match is extended word by word in both directions
and kept if it covers a full window. Winnowing guarantees no false negatives, and extension removes false positives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
)

from stockyard.functions.arrays import common_prefix_length, total
from stockyard.functions.evaluation import bind
from stockyard.llm import winnowing
from stockyard.llm.batches import map_texts
from stockyard.llm.documents import document_key
from stockyard.session import materialize

WINDOW_WORDS = 13
NGRAM_WORDS = 8
MIN_HIT_PERCENT = 5

_FILTER_BITS_PER_FINGERPRINT = 4096
_MAX_FILTER_BITS = 1 << 28


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_spans`, `item_ids` and `contaminated` for each row of `docs`.

    A window is `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the entire item if it is
    shorter. A document word is a hit if it falls within a matching window. `hit_spans` holds the contiguous ranges of
    hits as zero-based, end-exclusive word offsets.

    Null and empty texts have no words and are never flagged, and an empty benchmark flags nothing. Duplicate documents
    each get a result row. `item_ids` is deduplicated; items with a null id produce hits but are not listed.
    An empty corpus returns no rows.
    """
    return _score_contamination(
        docs, benchmark, window_words, gram_words, min_hit_percent
    ).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination` and return the rest unchanged."""
    scored = _score_contamination(
        docs, benchmark, window_words, gram_words, min_hit_percent
    )
    contaminated_keys = materialize(
        scored.filter("contaminated").select("key").distinct()
    )
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["key"], "left_anti"
    )


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    min_hit_percent: float,
) -> DataFrame:
    item_seeds = materialize(_build_item_seeds(benchmark, window_words, gram_words))
    doc_seeds = materialize(_build_document_seeds(docs, item_seeds, gram_words))
    hits = _extend_seed_matches(
        doc_seeds.select("key", inline("seeds")), item_seeds, gram_words
    )
    doc_hits = hits.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("hits"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    scored = doc_seeds.join(
        doc_hits.withColumn("hit_spans", _merge_spans(col("hits"))), "key", "left"
    ).select(
        "key",
        "doc_id",
        "n_words",
        *[coalesce(name, array()).alias(name) for name in ("hit_spans", "item_ids")],
    )
    scored = scored.withColumn(
        "n_hit", total(transform("hit_spans", lambda span: span.end - span.start))
    )
    n_hit = col("n_hit")
    return scored.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def _build_item_seeds(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def matches_item_window(
        window: int, _: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_words, window_words) == window

    def winnow(texts: list[bytes]) -> list[tuple]:
        return winnowing.seeds(
            texts, range(1, window_words + 1), gram_words, matches_item_window
        )

    items = benchmark.select(
        "item_id",
        map_texts(col("text"), winnow, winnowing.SEEDED_TEXT_SCHEMA).alias("winnowed"),
    )
    return items.select("item_id", inline("winnowed.seeds")).drop("position").distinct()


def _build_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, gram_words: int
) -> DataFrame:
    """Extract document seeds, using a broadcast bit filter to drop non-matches (nearly all) before the shuffle."""
    windows, n_seeds = item_seeds.select(collect_set("window"), count("*")).first()
    n_bits = min(max(n_seeds, 1) * _FILTER_BITS_PER_FINGERPRINT, _MAX_FILTER_BITS)
    bit_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_seeds, n_bits)
    )

    def might_contain(_: int, fingerprints: np.ndarray, __: np.ndarray) -> np.ndarray:
        bit_index = fingerprints % n_bits
        return (bit_filter.value[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)

    def winnow(texts: list[bytes]) -> list[tuple]:
        return winnowing.seeds(texts, windows, gram_words, might_contain)

    winnowed = map_texts(col("text"), winnow, winnowing.SEEDED_TEXT_SCHEMA).alias(
        "winnowed"
    )
    return docs.select(document_key(docs).alias("key"), "doc_id", winnowed).select(
        "key", "doc_id", "winnowed.*"
    )


def _build_bit_filter(item_seeds: DataFrame, n_bits: int) -> np.ndarray:
    """Build a single-hash Bloom filter over the item fingerprints.

    The size is capped at 32 MiB. Past the cap, more false positives reach the join, but there are no false negatives.
    """
    set_bits = item_seeds.select(
        pmod("fingerprint", lit(n_bits)).cast("int").alias("bit")
    )
    word_masks = (
        set_bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bitmap


def _extend_seed_matches(
    doc_seeds: DataFrame, item_seeds: DataFrame, gram_words: int
) -> DataFrame:
    item_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    gram_end = col("position") + least("window", lit(gram_words))
    start = col("position") - common_prefix_length(col("before"), col("item_before"))
    end = gram_end + common_prefix_length(col("after"), col("item_after"))
    hits = doc_seeds.join(item_seeds, ["fingerprint", "window", "gram"]).withColumns(
        {"start": start, "end": end}
    )
    return hits.filter("end - start >= window").select("key", "item_id", "start", "end")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans."""

    def to_spans(positions: Column) -> Column:
        next_positions = transform(positions, lambda position: position + 1)
        starts = array_except(positions, next_positions)
        ends = array_except(next_positions, positions)
        return arrays_zip(
            sort_array(starts).alias("start"), sort_array(ends).alias("end")
        )

    return bind(
        flatten(transform(spans, lambda span: sequence(span.start, span.end - 1))),
        to_spans,
    )
