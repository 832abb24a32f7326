"""Merkle tree manifest with one root digest for the whole corpus and a short inclusion proof for each row.

Each source has its own tree with its rows as leaves. The roots of these trees, the subroots, are the leaves of a
top-level tree. Internal nodes are content-addressed records mapping a digest to its children, so identical subtrees
are stored once.

A leaf's `path` is the rank of its source followed by its own rank, in base `arity`. Each digit selects a child.
A proof is built by following these digits from the root and collecting the siblings at each level. Requests that
share a path prefix are traversed as one row, so no node becomes a hot key, not even the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_insert,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    octet_length,
    repeat,
    reverse,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from stockyard.operators.joins import salted_join, union_by_name
from stockyard.operators.ordering import Order, OrderedGroups, group_sum, sum_before
from stockyard.session import (
    Materializer,
    run_concurrently,
    create_local_df,
    materialize,
    scratch_tables,
    estimate_num_tasks,
)

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_ARITY = 3

# Pads a path, once per missing level, when a source's tree is shorter than the tallest one.
_NO_DIGIT = "-"
# A single plan covering all levels would be replanned after each of its many shuffles, overloading the Spark driver.
_LEVELS_PER_PLAN = 3
_NODES_SCHEMA = "digest string, children array<string>, level int"
_PROOF_PATH_SCHEMA = "prefix string, digest string, segments array<struct<position: int, siblings: array<binary>>>"


@dataclass(frozen=True)
class Manifest:
    """A stored Merkle manifest.

    `leaves` has `doc_id`, `source`, `leaf`, `subroot` and `path`; `nodes` has `digest`, `children` and `level`.
    `height` is the length of every path. The manifest of an empty corpus has no rows, and its root is None.
    """

    root: str | None
    height: int
    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        root, height = spark.read.parquet(f"{folder}/root").first() or (None, 0)
        nodes = spark.read.schema(_NODES_SCHEMA).parquet(f"{folder}/nodes")
        return cls(root, height, spark.read.parquet(f"{folder}/leaves"), nodes)

    def with_proofs(self, requests: DataFrame) -> DataFrame:
        """Add or replace `proof` for rows with a leaf `path`, such as rows of `leaves`. Duplicates are allowed.

        A proof has one segment per level, from the leaf upward: the node's zero-based `position` under its parent and
        its `siblings` from left to right. A single-leaf corpus has an empty proof.
        """
        requests = materialize(requests.select("path", struct("*").alias("row")))
        partial_proofs = create_local_df(
            requests.sparkSession, [("", self.root, [])], _PROOF_PATH_SCHEMA
        )
        for depth in range(self.height - 1):
            prefixes = requests.select(
                substring("path", 1, depth + 1).alias("path")
            ).distinct()
            partial_proofs = self._descend(partial_proofs, prefixes, depth)
            if (self.height - 1 - depth) % _LEVELS_PER_PLAN == 0:
                partial_proofs = materialize(partial_proofs)
        complete_proofs = self._descend(
            partial_proofs, requests, max(self.height - 1, 0)
        )

        def hex_encode_siblings(segment: Column) -> Column:
            return segment.withField(
                "siblings",
                transform(segment.siblings, lambda digest: lower(F.hex(digest))),
            )

        proof = transform(reverse("segments"), hex_encode_siblings)
        return complete_proofs.select(
            col("row").withField("proof", proof).alias("row")
        ).select("row.*")

    def faults(self) -> DataFrame:
        """Check the integrity of the stored manifest and return each failing `digest` with its `fault`.

        A node is 'corrupt' if its children do not hash to its digest. A digest is 'missing' if the root or a node
        references it but no node or leaf has it, and 'unreferenced' in the opposite case. An empty result means the
        root authenticates every record.
        """
        root = create_local_df(
            self.nodes.sparkSession,
            [(self.root,)] if self.root else [],
            "digest string",
        )
        referenced = root.union(self.nodes.select(explode("children"))).withColumn(
            "is_named", lit(True)
        )
        checked_nodes = self.nodes.select(
            "digest",
            (col("digest") == combine_digests(col("children"))).alias("is_sound"),
        )
        all_digests = union_by_name(
            referenced,
            checked_nodes,
            self.leaves.selectExpr("leaf AS digest", "true AS is_sound"),
        )
        is_valid = bool_and("is_sound")
        fault = when(is_valid.isNull(), "missing").when(~is_valid, "corrupt")
        fault = fault.when(count("is_named") == 0, "unreferenced")
        return (
            all_digests.groupBy("digest")
            .agg(fault.alias("fault"))
            .filter("fault IS NOT NULL")
        )

    def changes_since(self, older: Manifest) -> DataFrame:
        """Diff against `older`, returning `source`, `doc_id` and the `change`: 'added', 'removed' or 'changed'.

        No text is read, and sources with an unchanged subroot are skipped. Rows with the same source and id, including
        nulls, are treated as one document, which also counts as changed if its number of duplicates differs.
        """
        all_leaves = union_by_name(
            self.leaves.withColumn("side", lit(1)),
            older.leaves.withColumn("side", lit(-1)),
        )
        side_aggs = [F.min("side").alias("oldest"), F.max("side").alias("newest")]
        changed_subroots = materialize(
            all_leaves.groupBy("subroot")
            .agg(*side_aggs)
            .filter("oldest = newest")
            .select("subroot")
        )
        by_leaf = all_leaves.join(changed_subroots, "subroot", "left_semi").groupBy(
            "source", "doc_id", "leaf"
        )
        change = when(F.min("oldest") == 1, "added").when(
            F.max("newest") == -1, "removed"
        )
        change = change.when(bool_or(col("surplus") != 0), "changed")
        by_document = by_leaf.agg(*side_aggs, F.sum("side").alias("surplus")).groupBy(
            "source", "doc_id"
        )
        return by_document.agg(change.alias("change")).filter("change IS NOT NULL")

    def _descend(
        self, partial_proofs: DataFrame, requests: DataFrame, depth: int
    ) -> DataFrame:
        """Extend each request's proof by one level, from the node reached by the first `depth` digits of its path."""
        path_columns = {
            "prefix": substring("path", 1, depth),
            "digit": substring("path", depth + 1, 1),
        }
        level_nodes = self.nodes.filter(col("level") == self.height - depth).drop(
            "level"
        )
        joined = partial_proofs.join(level_nodes, "digest", "left").join(
            requests.withColumns(path_columns).drop("path"), "prefix"
        )

        position = when(isnotnull("children"), conv("digit", 36, 10).cast("int"))
        siblings = transform(
            F.filter("children", lambda _, i: i != position), lambda child: unhex(child)
        )
        extended_segments = array_append(
            "segments", struct(position.alias("position"), siblings.alias("siblings"))
        )
        updated_columns = {
            "prefix": concat("prefix", "digit"),
            "digest": coalesce(get("children", position), "digest"),
            "segments": when(position.isNotNull(), extended_segments).otherwise(
                col("segments")
            ),
        }
        return joined.withColumns(updated_columns).drop("children", "digit")


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
    arity: int = DEFAULT_ARITY,
) -> Manifest:
    """Write the manifest of `docs` to a new folder. Requires the `doc_id` and `source` columns and all `fields`.

    Sources are sorted bytewise (nulls first), and their leaves by `doc_id` (nulls last) and then by digest. Each
    duplicate row gets its own leaf. Every `arity` consecutive nodes, or fewer at the end of a level, are combined into
    the SHA-256 of their digests until one node remains. Texts are hashed in full, and other columns are ignored.
    """
    if not 2 <= arity <= 36:
        raise ValueError(
            "The arity must be from 2 to 36, so that one digit can select a child."
        )
    spark = docs.sparkSession
    with scratch_tables(spark) as persist:
        digests = persist(
            docs.select(
                struct("source").alias("tree"),
                "doc_id",
                leaf_digest(fields).alias("digest"),
            )
        )
        source_levels = _levels(
            digests, [asc_nulls_last("doc_id"), "digest"], arity, persist
        )
        roots_by_height = [
            level.filter("width = 1").withColumn("height", lit(height))
            for height, level in enumerate(source_levels)
        ]
        subroots = persist(
            union_by_name(*roots_by_height).selectExpr(
                "0 AS tree", "tree AS below", "digest", "height"
            )
        )
        top_levels = _levels(subroots, ["below"], arity, persist)

        internal_levels = enumerate([*source_levels[1:], *top_levels[1:]], start=1)
        node_dfs = [
            level.select("digest", "children", lit(level_no).alias("level"))
            for level_no, level in internal_levels
        ]
        n_partitions = estimate_num_tasks(spark, digests.count())
        nodes = (
            union_by_name(create_local_df(spark, [], _NODES_SCHEMA), *node_dfs)
            .distinct()
            .repartition(n_partitions)
        )
        run_concurrently(
            spark,
            lambda: _build_leaves_with_paths(
                source_levels, top_levels, arity
            ).write.parquet(f"{folder}/leaves", compression="zstd"),
            lambda: nodes.write.parquet(
                f"{folder}/nodes", partitionBy="level", compression="zstd"
            ),
        )
        # Write the root last, so its presence marks the manifest as complete.
        top_levels[-1].selectExpr(
            "digest AS root", f"{len(node_dfs)} AS height"
        ).write.parquet(f"{folder}/root")
    return Manifest.read(spark, folder)


def leaf_digest(fields: Sequence[Column | str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as `<byte length>:<value>`, or `-` if null."""
    values = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(text, lit("-")) for text in length_prefixed]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""

    def compute_parent_digest(node: Column, segment: Column) -> Column:
        return combine_digests(
            array_insert(segment.siblings, segment.position + 1, node)
        )

    return aggregate(proof, leaf, compute_parent_digest)


def combine_digests(digests: Column) -> Column:
    return sha2(concat_ws("", digests), 256)


def _levels(
    leaves: DataFrame, order: Order, arity: int, persist: Materializer
) -> list[DataFrame]:
    """Build every `tree` bottom-up, one DataFrame per level, with each node's zero-based `rank` and level `width`."""
    spark = leaves.sparkSession
    ordered_leaves = OrderedGroups.of(leaves, ["tree"], order)
    ranked = ordered_leaves.with_running(
        rank=sum_before(lit(1)), width=group_sum(lit(1))
    ).rows
    levels = [persist(ranked.repartition(estimate_num_tasks(spark, leaves.count())))]
    parent_keys = [
        expr(f"rank div {arity} AS rank"),
        expr(f"(width + {arity - 1}) div {arity} AS width"),
    ]
    children = sort_array(collect_list(struct("rank", "digest"))).digest.alias(
        "children"
    )
    while n_children := (child_nodes := levels[-1].filter("width > 1")).count():
        parents = (
            child_nodes.groupBy("tree", *parent_keys)
            .agg(children)
            .withColumn("digest", combine_digests(col("children")))
        )
        levels.append(
            persist(parents.repartition(estimate_num_tasks(spark, n_children)))
        )
    return levels


def _build_leaves_with_paths(
    source_levels: list[DataFrame], top_levels: list[DataFrame], arity: int
) -> DataFrame:
    """Return the leaves of the per-source trees, each with its `subroot` and its `path` from the root."""
    digits = conv(col("rank").cast("string"), 10, arity)
    height = col("height")
    subroot_path = concat(
        lpad(digits, len(top_levels) - 1, "0"),
        repeat(lit(_NO_DIGIT), len(source_levels) - 1 - height),
    )
    sources = (
        top_levels[0]
        .select("below", "digest", "height", subroot_path)
        .toDF("tree", "subroot", "height", "to_subroot")
    )
    path = concat("to_subroot", lpad(digits, height, "0"))
    joined = salted_join(source_levels[0], sources, "tree", spread_by="rank")
    return joined.select(
        "doc_id",
        "tree.source",
        col("digest").alias("leaf"),
        "subroot",
        path.alias("path"),
    )
