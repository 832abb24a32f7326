import hashlib
from dataclasses import replace
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, lit, reverse, when

from stockyard.llm import jobs, merkle
from stockyard.session import create_local_df
from tests.support import index_by, collect_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def reference_merkle_tree(nodes, arity):
    """Return the root digest and each node's proof as (position, siblings) pairs, one per level from the bottom up."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [*map(list, batched(nodes, arity))]
        for proof, (group, position) in zip(
            proofs, (divmod(index, arity) for index in indices), strict=True
        ):
            proof.append(
                (position, groups[group][:position] + groups[group][position + 1 :])
            )
        nodes, indices = [sha256(*group) for group in groups], [
            index // arity for index in indices
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity):
    """Return the root digest and a (row, leaf, subroot, proof) tuple for each row, in leaf order."""

    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is None,
            doc_id or 0,
            plain_leaf(row),
        )

    source_groups = [
        [*members]
        for _, members in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    trees = [
        reference_merkle_tree([*map(plain_leaf, members)], arity)
        for members in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return root, [
        (row, plain_leaf(row), subroot, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs, strict=True
        )
        for row, proof in zip(members, proofs, strict=True)
    ]


def get_proofs(manifest, requests):
    rows = sorted(
        collect_rows(manifest.with_proofs(requests)), key=lambda row: row["path"]
    )
    return [
        (
            row["leaf"],
            row["subroot"],
            [(*segment.values(),) for segment in row["proof"]],
        )
        for row in rows
    ]


def assert_matches_reference_manifest(docs, output_dir, arity=3):
    manifest = merkle.write_manifest(docs, str(output_dir), arity=arity)
    root, leaves = reference_manifest(collect_rows(docs), arity)
    assert manifest.root == root and get_proofs(manifest, manifest.leaves) == [
        leaf[1:] for leaf in leaves
    ]
    return manifest, [leaf[1:] for leaf in leaves]


@pytest.mark.parametrize("arity", [3, 16])
def test_manifest_matches_reference_across_tree_heights(
    spark, small_tasks, tmp_path, arity
):
    sizes = {None: 2, "": 1, "b": 3, "Z": 4, "￮": 9, "\U0001f600": 28}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = create_local_df(
        spark,
        [(i * 7 % 47 - 9, source, "en", 2, "é\n") for i, source in enumerate(sources)],
        SCHEMA,
    )
    assert_matches_reference_manifest(docs.repartition(5), tmp_path, arity)


def test_stored_manifest_returns_proofs_for_edge_case_requests(
    spark, odd_docs, tmp_path
):
    _, leaves = assert_matches_reference_manifest(odd_docs, tmp_path)
    stored = merkle.Manifest.read(spark, str(tmp_path))
    requests = stored.leaves.filter("doc_id IS NULL").withColumns(
        dict.fromkeys(["digest", "row", "proof"], lit(0))
    )
    assert get_proofs(stored, requests.union(requests)) == [leaves[5]] * 2


def test_identical_subtrees_are_deduplicated(spark, tmp_path):
    manifest, _ = assert_matches_reference_manifest(
        create_local_df(spark, [(1, "a", "en", 1, "x")] * 27, SCHEMA), tmp_path
    )
    assert (manifest.height, manifest.nodes.count()) == (3, 3)


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark, tmp_path):
    docs = create_local_df(spark, [(None,) * 5], SCHEMA)
    manifest, _ = assert_matches_reference_manifest(docs, tmp_path)
    assert manifest.root == sha256("-----")
    assert (
        collect_rows(
            jobs.write_and_verify_manifest(
                docs.limit(0).withColumn("received_text", col("text"))
            )
        )
        == []
    )


def test_verification_detects_modified_text(spark):
    # The received texts are corrupted on purpose.
    pairs = [
        ("same", "same"),
        ("a\nb", "ab"),
        ("", None),
        (None, "-"),
        (None, None),
        ("é", "é"),
    ]
    rows = [(i, "ab"[i % 2], "en", 0, *pair) for i, pair in enumerate(pairs)]
    docs = create_local_df(spark, rows, f"{SCHEMA}, received_text string")
    assert index_by(jobs.write_and_verify_manifest(docs), "doc_id", "verified") == {
        i: a == b for i, (a, b) in enumerate(pairs)
    }


def test_faults_reports_missing_unreferenced_and_corrupt_nodes(
    spark, odd_docs, tmp_path
):
    manifest = merkle.write_manifest(odd_docs, str(tmp_path))
    assert collect_rows(manifest.faults()) == []
    # Corrupt the manifest in two ways: drop the root node's record, or reverse its children.
    is_root = col("digest") == manifest.root
    nodes = manifest.nodes
    orphans = dict.fromkeys(nodes.filter(is_root).first().children, "unreferenced")
    without_root = replace(manifest, nodes=nodes.filter(~is_root))
    assert index_by(without_root.faults(), "digest", "fault") == orphans | {
        manifest.root: "missing"
    }
    reordered_nodes = nodes.withColumn(
        "children", when(is_root, reverse("children")).otherwise(col("children"))
    )
    assert index_by(
        replace(manifest, nodes=reordered_nodes).faults(), "digest", "fault"
    ) == {manifest.root: "corrupt"}


def test_changes_since_reports_added_removed_and_changed_documents(spark, tmp_path):
    def build_manifest(name, rows):
        docs = create_local_df(
            spark,
            [(doc_id, source, "en", 1, text) for source, doc_id, text in rows],
            SCHEMA,
        )
        return merkle.write_manifest(docs, str(tmp_path / name))

    common_rows = [("quiet", 1, "x"), ("quiet", 2, None), ("a", 3, "x"), ("a", 4, "x")]
    old = build_manifest(
        "old", [*common_rows, ("a", 5, "x"), (None, None, "x"), ("gone", 6, "x")]
    )
    new = build_manifest(
        "new", [*common_rows, ("a", 4, "x"), (None, None, "y"), ("a", 6, "x")]
    )
    assert {*new.changes_since(old).collect()} == {
        ("a", 4, "changed"),
        ("a", 5, "removed"),
        ("a", 6, "added"),
        ("gone", 6, "removed"),
        (None, None, "changed"),
    }
    empty = build_manifest("empty", [])
    assert new.changes_since(new).isEmpty() and empty.faults().isEmpty()
    assert [row.change for row in old.changes_since(empty).collect()] == ["added"] * 7
