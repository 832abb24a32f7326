"""Mix the sources of a corpus to target weights and produce shuffled, equally sized shards.

Each source's documents are concatenated in pseudo-random order and split into blocks of `block_words` words. The
source's target determines its block quota. A splitting tree allocates the quotas to shards; each shard then takes its
own range of every source's permuted blocks and shuffles them. Blocks are sampled without replacement within an epoch,
and the last block sampled from a source is truncated to meet the target word count exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from stockyard.functions.evaluation import bind
from stockyard.llm import splitting_tree
from stockyard.llm.batches import map_batches, ranges, splitmix64
from stockyard.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    word_count,
)
from stockyard.llm.running_sums import with_prefix_sums
from stockyard.session import create_local_df, materialize

# A mapping from source to weight, or a function from the sources (sorted by code point, nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Iterable[float]]

MAX_SOURCES = 1_000_000

_POSITION_COLUMNS = ("shard", "slot", "block_offset")
_SOURCES_SCHEMA = (
    "name string, source_size long, documents long, source_no long, target double"
)


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `pieces` maps word ranges of documents to an output `shard`, block `slot` and `block_offset`."""

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size` in words, its source's size and `target`, and the number of words `taken`."""
        sampled_words = self.pieces.groupBy("key").agg(F.sum("n_words").alias("taken"))
        usage = self.sizes.join(sampled_words, "key", "left").fillna({"taken": 0})
        return usage.select(
            "doc_id", "source", "size", "source_size", "target", "taken"
        )

    def shards(self) -> DataFrame:
        """Return the pieces with their text, partitioned by shard and sorted in reading order."""
        piece = struct(*_POSITION_COLUMNS, "epoch", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy("key").agg(
            collect_list(piece).alias("pieces")
        )
        spaced_words = regexp_extract_all(
            "row.text",
            lit(f"(?:^[{WHITESPACE_CHARS}]+)?{WORD_PATTERN}[{WHITESPACE_CHARS}]*"),
            0,
        )

        def slice_into_pieces(words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                return piece.withField(
                    "text",
                    concat_ws("", F.slice(words, piece.first_word + 1, piece.n_words)),
                )

            return transform("pieces", with_text)

        docs = deduplicate_by_key(self.docs, "source").join(pieces_by_doc, "key")
        pieces = docs.select(
            "row.doc_id", "row.source", inline(bind(spaced_words, slice_into_pieces))
        )
        return pieces.repartition("shard").sortWithinPartitions(*_POSITION_COLUMNS)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, reading each source at most `max_epochs` times.

    The plan is deterministic for the given rows and seed. Null is treated as a regular source, and sources missing
    from a weight mapping get zero weight. Null and empty texts have no words. Rows are deduplicated on `doc_id`,
    `source` and `text`. Empty input gives an empty mix. One row per source, up to `MAX_SOURCES`, is collected to the
    driver.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "source", "text")
    size = word_count(col("text")).alias("size")
    sizes = materialize(
        docs.select(
            document_key(docs, "source").alias("key"), "doc_id", "source", size
        ).distinct()
    )

    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("words"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before weighting them."
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in totals]
    word_counts = [row.words for row in totals]
    source_weights = (
        [*weights(names)]
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    caps = [Fraction(max_epochs) * count for count in word_counts]
    targets = allocate_capped_shares(
        Fraction(budget) * sum(word_counts), source_weights, caps
    )

    sources = [
        (*row, index, float(target))
        for index, (row, target) in enumerate(zip(totals, targets, strict=True))
    ]
    sizes = sizes.join(
        broadcast(create_local_df(spark, sources, _SOURCES_SCHEMA)),
        col("source").eqNullSafe(col("name")),
    )

    target_words = [
        min(round(target), math.floor(cap))
        for target, cap in zip(targets, caps, strict=True)
    ]
    allocator = _BlockAllocator(
        np.array(word_counts, np.int64),
        np.array(target_words, np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    sampled_blocks = map_batches(
        spark.range(allocator.shards), allocator.draw_all, _BlockAllocator.SCHEMA
    )
    return MixPlan(
        docs,
        sizes,
        _join_documents_to_blocks(
            sizes, materialize(sampled_blocks), block_words, seed
        ),
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Split `total` in proportion to `weights`, redistributing any excess over a cap among the other shares."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative.")
    weights = [Fraction(weight) for weight, _ in zip(weights, caps, strict=True)]
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[i] = min(caps[i], total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


class _BlockAllocator:
    """Assigns blocks to the slots of any shard, given each source's available and target word counts."""

    SCHEMA = "shard long, slot long, source_no long, epoch long, block long, drawn_words long"

    def __init__(
        self,
        word_counts: np.ndarray,
        wanted: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._words = word_counts
        self._wanted = wanted
        self._block_words = block_words
        self._seed = seed
        self._blocks = -(-word_counts // block_words)
        full_epochs, remainder = np.divmod(wanted, np.maximum(word_counts, 1))
        self._quotas = full_epochs * self._blocks - (-remainder // block_words)
        self.shards = -(-int(self._quotas.sum()) // shard_blocks)

    def draw_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        return (
            self._draw(shard) for batch in batches for shard in batch["id"].to_pylist()
        )

    def _draw(self, shard: int) -> tuple[np.ndarray, ...]:
        offsets, counts = splitting_tree.allocate_shard_blocks(
            self._quotas, shard, self.shards, self._seed
        )
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, position = np.divmod(ranges(offsets, counts), self._blocks[source])
        word_counts = self._words[source]
        keys = splitmix64(
            splitmix64((source << 32 | epoch).astype(np.uint64) + 1) + self._seed
        )
        # Permute only full blocks. The partial block ends each epoch, so the word count before any position is known.
        block = splitting_tree.permute(position, word_counts // self._block_words, keys)
        remaining_words = (
            self._wanted[source] - epoch * word_counts - position * self._block_words
        )
        slot = np.random.default_rng([self._seed, shard, shard + 1]).permutation(
            len(source)
        )
        return (
            np.full(len(source), shard),
            slot,
            source,
            epoch,
            block,
            np.minimum(remaining_words, self._block_words),
        )


def _join_documents_to_blocks(
    sizes: DataFrame, sampled_blocks: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the word ranges where documents overlap the sampled blocks."""
    sort_hash = xxhash64("key", lit(seed))
    bucket = pmod(sort_hash, ceil(sqrt("documents")))
    doc_offsets = with_prefix_sums(
        sizes.filter(col("size") > 0),
        ["source_no"],
        bucket,
        [sort_hash, col("key")],
        ["size"],
    )
    blocks = expr(
        f"sequence(size_before div {block_words}, (size_before + size - 1) div {block_words})"
    )
    overlaps = doc_offsets.select(
        "key", "source_no", "size_before", "size", explode(blocks).alias("block")
    )

    block_start = col("block") * block_words
    start = greatest("size_before", block_start)
    end = least(col("size_before") + col("size"), block_start + col("drawn_words"))
    return (
        overlaps.join(sampled_blocks, ["source_no", "block"])
        .filter(start < end)
        .select(
            "key",
            "shard",
            "slot",
            (start - block_start).alias("block_offset"),
            "epoch",
            (start - col("size_before")).cast("int").alias("first_word"),
            (end - start).cast("int").alias("n_words"),
        )
    )
