import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from stockyard.llm import jobs, mixing, splitting_tree
from stockyard.session import create_local_df
from tests.llm.support import split_words
from tests.support import assert_same_rows, index_by, load_rows, collect_rows


def reference_capped_targets(sizes):
    """Compute per-source targets by capping them and redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def assert_meets_targets(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_capped_targets(sizes)
    for row in usage:
        source = row["source"]
        epochs = row["target"] / max(row["source_size"], 1)
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - targets[source]) <= 0.5
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
        )


def test_every_source_meets_its_target_word_count(spark, data_dir):
    usage = collect_rows(jobs.source_mix_usage(spark, data_dir))
    texts = index_by(load_rows(data_dir, "documents"), "doc_id", "text")
    assert index_by(usage, "doc_id", "size") == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert_meets_targets(usage)


def test_shards_are_balanced_disjoint_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            "\n ".join(f"{i}.{n}" for n in range(rng.randrange(40))),
            rng.choice("aabc"),
        )
        for i in range(120)
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, source string")
    options = {
        "weights": {"a": 1, "b": 3},
        "budget": 0.8,
        "max_epochs": 2,
        "block_words": 7,
        "shard_blocks": 16,
    }
    chunks = collect_rows(mixing.plan_mix(docs, **options).shards())
    assert_same_rows(mixing.plan_mix(docs.repartition(3), **options).shards(), chunks)

    slots_by_shard = defaultdict(list)
    sample_counts = Counter()
    for chunk in chunks:
        text = rows[chunk["doc_id"]][1]
        start = chunk["first_word"]
        assert (
            chunk["text"] in text
            and chunk["text"].split() == text.split()[start : start + chunk["n_words"]]
        )
        sample_counts.update((chunk["epoch"], word) for word in chunk["text"].split())
        slots_by_shard[chunk["shard"]].append(chunk["slot"])
    assert max(sample_counts.values()) == 1 and {
        chunk["source"] for chunk in chunks
    } == {"a", "b"}
    assert all(
        slots == sorted(slots) and len(set(slots)) in (15, 16)
        for slots in slots_by_shard.values()
    )


def test_shard_allocation_meets_quotas_exactly_for_billions_of_blocks():
    quotas = np.array([30 * 10**9, 0, 5, 10**9 + 7])
    allocated = np.zeros(4, int)
    for shard in range(7):
        offsets, counts = splitting_tree.allocate_shard_blocks(quotas, shard, 7, seed=1)
        assert (offsets == allocated).all() and abs(counts.sum() - quotas.sum() / 7) < 1
        allocated += counts
    assert (allocated == quotas).all()


def test_splits_are_hypergeometric():
    counts = np.array([4, 3, 2])
    rng = np.random.default_rng(0)
    draws = Counter(
        tuple(splitting_tree.multivariate_hypergeometric(counts, 4, rng))
        for _ in range(8000)
    )
    for (a, b, c), count in draws.items():
        assert count / 8000 == pytest.approx(
            math.comb(4, a) * math.comb(3, b) * math.comb(2, c) / 126, abs=0.015
        )


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 1000])
def test_blocks_are_permuted(size):
    positions = np.arange(size + 1)
    permuted = splitting_tree.permute(
        positions, np.full(size + 1, size), np.full(size + 1, 7, np.uint64)
    )
    assert sorted(permuted) == [*positions] and permuted[-1] == size
    assert size < 64 or (permuted == positions).mean() < 0.2


def test_shares_are_capped_when_budget_exceeds_total_capacity():
    assert mixing.allocate_capped_shares(Fraction(100), [1, 0, 3], [10, 50, 20]) == [
        10,
        0,
        20,
    ]


def test_edge_case_rows(odd_docs):
    usage = collect_rows(jobs.build_standard_mix(odd_docs).usage())
    assert sorted(row["size"] for row in usage) == [0, 0, 0, 2, 2, 2, 3, 70_000]
    assert_meets_targets(usage)


def test_empty_input_and_blank_documents(odd_docs):
    assert collect_rows(jobs.build_standard_mix(odd_docs.limit(0)).shards()) == []
    blank_usage = jobs.build_standard_mix(odd_docs.filter("doc_id < 3")).usage()
    assert index_by(blank_usage, "doc_id", "target", "taken") == {1: (0, 0), 2: (0, 0)}
