import random

import pytest
import xxhash
from pyspark.sql.functions import col

from stockyard.llm import anchor_points, jobs, simhash
from stockyard.session import create_local_df
from tests.llm.conftest import LONG_TEXT
from tests.llm.support import (
    make_corpus,
    lower_ascii,
    reference_connected_components,
    split_words,
)
from tests.support import index_by, load_rows, collect_rows


def plain_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force(spark, tiny_data_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in load_rows(tiny_data_dir, "documents")
    }
    components = reference_connected_components(
        fingerprints, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 3
    )
    assert len(set(components.values())) < len(components)
    assert index_by(
        jobs.near_duplicate_documents(spark, tiny_data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == {
        doc_id: (f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    }


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        " ",
        "One",
        "one two",
        "a b c d",
        "É\x0bé\N{NO-BREAK SPACE}x\x1cy Z",
        "ha " * 70_000,
        LONG_TEXT,
    ]
    actual = make_corpus(spark, texts).select(simhash.fingerprint(col("text")))
    assert [bits % 2**64 for (bits,) in actual.collect()] == [
        *map(plain_fingerprint, texts)
    ]


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(1, 4096), (3, 4096), (3, 8), (5, 4096)]
)
def test_spanning_edges_preserve_connected_components(
    spark, configure, max_distance, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(100)]]
    for _ in range(400):
        flipped = rng.sample(
            range(64), rng.choice([1, max_distance, max_distance, max_distance + 1])
        )
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in flipped)
        )
    fingerprints = sorted({(bits + 2**63) % 2**64 - 2**63 for bits in fingerprints})
    df = create_local_df(spark, [(bits,) for bits in fingerprints], "fingerprint long")
    edges = {
        frozenset(edge)
        for edge in anchor_points.find_spanning_edges(
            df, max_distance, tile_rows
        ).collect()
    }
    actual = reference_connected_components(fingerprints, lambda a, b: {a, b} in edges)
    assert actual == reference_connected_components(
        fingerprints, lambda a, b: distance(a, b) <= max_distance
    )


def test_edge_case_rows(odd_docs):
    groups = [
        (row["doc_id"], row["component_id"])
        for row in collect_rows(simhash.near_duplicate_groups(odd_docs))
    ]
    assert sorted(groups, key=str) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (None, None),
    ]
    assert collect_rows(simhash.near_duplicate_groups(odd_docs.limit(0))) == []
