"""SimHash near-duplicate detection: documents match if their fingerprints are within a small Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockyard.llm.anchor_points import TILE_ROWS, find_spanning_edges
from stockyard.llm.batches import map_texts
from stockyard.llm.documents import document_key, deduplicate_by_key
from stockyard.operators.components import connected_components, relabel_nodes
from stockyard.session import materialize, scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASH_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting duplicates.
    Only A-Z is lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null texts and
    texts without words hash to 0.
    """
    return map_texts(
        text,
        lambda texts: [_compute_simhash(text, shingle_words) for text in texts],
        "long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts without words are matched like any others, and duplicate rows are preserved. Rows with a null id are grouped
    too, but `component_id` is null only if all ids in the group are null. An empty corpus returns no rows.
    """
    fingerprints, representatives = _group(docs, shingle_words, max_distance, tile_rows)
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id per group, with all its columns. Nulls sort last; a text hash breaks ties."""
    _, representatives = _group(docs, shingle_words, max_distance, tile_rows)
    return (
        deduplicate_by_key(docs)
        .join(
            representatives.filter("key = first_key").select("key"), "key", "left_semi"
        )
        .select("row.*")
    )


def _group(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row and, per fingerprint, its own minimum document key and that of its group.

    Only distinct fingerprints are compared, so exact duplicates add no comparison cost.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key(docs).alias("key"), "doc_id", fingerprint_col)
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        distinct = checkpoint(
            fingerprints.groupBy("fingerprint").agg(
                F.min("key").alias("key"), F.min("doc_id").alias("id")
            )
        )
        components = connected_components(
            find_spanning_edges(distinct, max_distance, tile_rows)
        )
        grouped = relabel_nodes(
            distinct.withColumn("group", col("fingerprint")), "group", components
        )
        representatives = grouped.groupBy("group").agg(
            F.min("key").alias("first_key"), F.min("id").alias("component_id")
        )
        return fingerprints, materialize(
            grouped.join(checkpoint(representatives), "group").drop("group", "id")
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[i:] for i in range(min(shingle_words, len(words)))], strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
