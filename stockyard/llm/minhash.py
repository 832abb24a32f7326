"""Near-duplicate detection by the Jaccard similarity of word shingle sets, using MinHash LSH.

Documents with identical shingle sets form one equivalence class. Each class gets a SuperMinHash signature, and classes
that match on a band share an LSH bucket. Candidate pairs are verified on the full sets, and the resulting edges are
grouped into connected components by union-find. Shingles are represented by 64-bit hashes.

Buckets are never expanded into all pairs. Each class is first compared with one leader, which connects a cluster of
near duplicates in linear time. For buckets that still span several components, an exact prefix filter on the rarest
shingles prunes pairs that cannot reach the threshold, so documents that only share a long passage are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from stockyard.llm import superminhash, union_find
from stockyard.llm.batches import map_texts, find_run_starts, splitmix64
from stockyard.llm.documents import document_key, deduplicate_by_key
from stockyard.llm.sieve import prefilter_by_key
from stockyard.operators.components import relabel_nodes
from stockyard.operators.joins import salted_join, union_by_name
from stockyard.session import (
    Materializer,
    materialize,
    scratch_tables,
    estimate_num_tasks,
)

_SKETCH = "struct<digest: binary, n_shingles: long, bands: array<long>>"


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling and LSH settings. Documents match if their Jaccard similarity is at least `min_similarity`.

    A shingle is `shingle_words` consecutive words; a shorter text is a single shingle. Words are split on ASCII
    whitespace, and only A to Z are lowercased. The signature has `bands` bands of `band_slots` slots each; see
    `miss_chance` for the resulting false negative rate.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 42
    band_slots: int = 6

    def __post_init__(self):
        if (
            not 0 < self.min_similarity <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "The similarity must be above 0 and at most 1, and all sizes at least 1."
            )
        if self.bands * self.band_slots > superminhash.MAX_SLOTS:
            raise ValueError(f"A signature has {superminhash.MAX_SLOTS} slots at most.")

    @property
    def miss_chance(self) -> float:
        """Approximate probability that a pair at the threshold shares no band. It falls fast as similarity rises."""
        return (1 - self.min_similarity**self.band_slots) ** self.bands

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = splitmix64(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes)
        return hashes[find_run_starts(hashes)]

    def sketches(self, texts: list[bytes]) -> Iterator[tuple[bytes, int, np.ndarray]]:
        """Return, for each text, a 128-bit digest of its shingle set, the set size and one LSH key per band."""
        sets = [*map(self.shingles, texts)]
        signatures = superminhash.compute_signatures(sets, self.bands * self.band_slots)
        band_keys = (
            splitmix64(signatures)
            .reshape(len(sets), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        return zip(
            map(xxhash.xxh3_128_digest, sets), map(len, sets), band_keys, strict=True
        )

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches a set of `size` shingles, given their `overlap`."""
        threshold = Fraction(self.min_similarity).limit_denominator(10**6)
        scaled_size_sum = overlap.cast("long") * (
            threshold.numerator + threshold.denominator
        )
        return call_function("div", scaled_size_sum, lit(threshold.numerator)) - size


def find_near_duplicate_groups(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component, for each row.

    Texts are never truncated. A text that is null or has no words has an empty shingle set and matches nothing.
    Duplicate rows each get a result. Rows with a null id take part in matching, but `component_id` is null only if
    all ids in the component are. Other columns are ignored, and empty input returns no rows.
    """
    sketches, canonical = _group(docs, resemblance)
    joined = salted_join(
        sketches.drop("bands"), canonical, "digest", spread_by="row_no", how="left"
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, with all its columns.

    Ties are broken by a hash of the text. Texts without words are only deduplicated on exact id and text.
    """
    sketches, canonical = _group(docs, resemblance)
    keys_to_keep = canonical.select(col("first_key").alias("key")).union(
        sketches.filter("n_shingles = 0").select("key")
    )
    return (
        deduplicate_by_key(docs)
        .join(keys_to_keep.distinct(), "key", "left_semi")
        .select("row.*")
    )


def _group(docs: DataFrame, resemblance: MinHashConfig) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches and a mapping from each non-empty set's `digest` to its group's first document."""
    texts = docs.select(document_key(docs).alias("key"), "doc_id", "text")
    sketch = map_texts(col("text"), resemblance.sketches, _SKETCH)
    sketches = texts.select("key", "doc_id", sketch.alias("sketch")).select(
        "key", "doc_id", "sketch.*"
    )
    sketches = materialize(sketches.withColumn("row_no", monotonically_increasing_id()))
    with scratch_tables(docs.sparkSession) as persist_wide:
        num_tasks = estimate_num_tasks(docs.sparkSession, sketches.count())

        def persist(narrow_df: DataFrame) -> DataFrame:
            return persist_wide(narrow_df.repartition(num_tasks))

        min_aggs = [
            F.min(name).alias(alias)
            for name, alias in (("row_no", "node"), ("key", "key"), ("doc_id", "id"))
        ]
        classes = persist_wide(
            sketches.filter("n_shingles > 0").groupBy("digest", "bands").agg(*min_aggs)
        )
        members = _assign_lsh_buckets(classes, persist)
        candidates = persist(
            classes.select("node", "key").join(members, "node", "left_semi")
        )
        components = _find_components(
            members,
            persist_wide(_rebuild_shingle_sets(candidates, texts, resemblance)),
            resemblance,
            persist,
        )

        grouped = persist(_assign_groups(classes.drop("bands"), components))
        canonical = grouped.groupBy("group").agg(
            F.min("key").alias("first_key"), F.min("id").alias("first_id")
        )
        labeled = salted_join(grouped, canonical, "group", spread_by="node")
        return sketches, materialize(labeled.select("digest", "first_key", "first_id"))


def _assign_lsh_buckets(classes: DataFrame, persist: Materializer) -> DataFrame:
    """Return one row per class (`node`) and LSH `bucket` shared with another class, with the bucket's `leader`."""
    banded = classes.select("node", explode("bands").alias("bucket"))
    leaders = persist(
        _find_mixed_buckets(banded, "node", F.min("node").alias("leader"))
    )
    return persist(prefilter_by_key(banded, leaders, "bucket").join(leaders, "bucket"))


def _find_components(
    members: DataFrame,
    sets: DataFrame,
    resemblance: MinHashConfig,
    persist: Materializer,
) -> DataFrame:
    """Return the connected components of the similarity graph over classes that share a band."""
    edges = [
        persist(_similar(persist(_pair_with_best_leader(members)), sets, resemblance))
    ]
    components = union_find.find_connected_components(*edges)

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        if (pairs := persist(pairs)).isEmpty():
            return components
        edges.append(persist(_similar(pairs, sets, resemblance)))
        return union_find.find_connected_components(union_by_name(*edges))

    unresolved = members.join(
        persist(_find_mixed_buckets(_assign_groups(members, components), "group")),
        "bucket",
    )
    if (unresolved := persist(unresolved.select("node").distinct())).isEmpty():
        return components
    prefix_index = persist(
        _assign_groups(
            _build_prefix_filter_buckets(
                sets.join(unresolved, "node"), resemblance, persist
            ),
            components,
        )
    )

    # The set with the largest `room` is the least edited in its cluster, so it matches the most other sets.
    leader = F.max(struct("room", "node", "size", "group")).alias("leader")
    buckets = persist(
        _find_mixed_buckets(
            prefix_index, "group", leader, F.min("size").alias("smallest")
        )
    )
    candidates = persist(
        prefix_index.join(buckets, "bucket").filter("room >= smallest")
    )
    followers = candidates.filter(
        "group != leader.group AND room >= leader.size AND size <= leader.room"
    )
    components = verify_and_merge(
        _pair_with_best_leader(followers.withColumn("leader", col("leader.node")))
    )
    return verify_and_merge(
        _find_remaining_pairs(
            persist(_assign_groups(candidates.drop("leader"), components)), persist
        )
    )


def _assign_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    return relabel_nodes(rows.withColumn("group", col("node")), "group", components)


def _find_mixed_buckets(members: DataFrame, column: str, *aggs: Column) -> DataFrame:
    """Return the buckets with more than one distinct value of `column`, with the given aggregates."""
    is_mixed = (F.min(column) != F.max(column)).alias("is_mixed")
    return (
        members.groupBy("bucket")
        .agg(is_mixed, *aggs)
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _rebuild_shingle_sets(
    wanted: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Recompute the shingle sets of the few classes that share a band. Sets are larger than texts, so aren't stored."""
    node_texts = (
        prefilter_by_key(texts, wanted, "key")
        .join(wanted, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def to_shingle_sets(batch: list[bytes]) -> list[np.ndarray]:
        return [resemblance.shingles(text).view(np.int64) for text in batch]

    return node_texts.select(
        "node", map_texts(col("text"), to_shingle_sets, "array<long>").alias("shingles")
    )


def _pair_with_best_leader(members: DataFrame) -> DataFrame:
    """Pair each class `b` with the leader `a` that it shares the most buckets with."""
    return (
        members.filter("node != leader")
        .groupBy(col("node").alias("b"))
        .agg(mode("leader").alias("a"))
    )


def _similar(
    pairs: DataFrame, sets: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    joined = salted_join(pairs, sets.toDF("a", "of_a"), "a", spread_by="b").join(
        sets.toDF("b", "of_b"), "b"
    )
    overlap = F.size(array_intersect("of_a", "of_b"))
    return joined.filter(
        F.size("of_b") <= resemblance.largest_partner(F.size("of_a"), overlap)
    ).select("a", "b")


def _build_prefix_filter_buckets(
    sets: DataFrame, resemblance: MinHashConfig, persist: Materializer
) -> DataFrame:
    """Assign each set to a `bucket` for every shingle that could be the rarest one it shares with a matching set.

    The overlap is then limited to that shingle and the more frequent ones, which bounds the size of the matching
    set; `room` holds that bound. A set with too many unique shingles cannot match and gets no buckets.
    """
    postings = sets.select(
        "node", F.size("shingles").alias("size"), explode("shingles").alias("bucket")
    )
    shared_shingles = persist(postings.groupBy("bucket").count().filter("count > 1"))
    by_frequency_desc = sort_array(
        collect_list(struct("count", "bucket")), asc=False
    ).bucket
    ordered = (
        postings.join(shared_shingles, "bucket")
        .groupBy("node", "size")
        .agg(by_frequency_desc.alias("buckets"))
    )
    size = col("size")
    overlap = col("commoner") + 1
    max_match_size = resemblance.largest_partner(size, overlap)
    entries = ordered.select(
        "node", "size", posexplode("buckets").alias("commoner", "bucket")
    )
    return entries.filter(max_match_size >= overlap).select(
        "bucket", "node", "size", max_match_size.alias("room")
    )


def _find_remaining_pairs(members: DataFrame, persist: Materializer) -> DataFrame:
    """Return the candidate pairs that could still merge two groups.

    Any missing edge has an endpoint outside its bucket's largest group, so only those nodes are joined to the bucket.
    """
    group_sizes = members.groupBy("bucket", "group").count()
    largest_groups = persist(
        group_sizes.groupBy("bucket").agg(max_by("group", "count").alias("largest"))
    )
    other_nodes = members.join(largest_groups, "bucket").filter("group != largest")
    other_nodes = persist(
        other_nodes.select(
            "bucket", struct("node", "group", "size", "room").alias("other")
        )
    )
    return (
        salted_join(members, other_nodes, "bucket", spread_by="node")
        .filter("group != other.group AND room >= other.size AND size <= other.room")
        .selectExpr("least(node, other.node) AS a", "greatest(node, other.node) AS b")
        .distinct()
    )
