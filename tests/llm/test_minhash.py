import random

import numpy as np
import pytest

from stockyard.llm import jobs, jobs_sql, minhash, superminhash, union_find
from stockyard.llm.minhash import MinHashConfig
from stockyard.session import create_local_df
from tests.llm.support import (
    make_corpus,
    generate_random_words,
    lower_ascii,
    reference_connected_components,
    split_words,
)
from tests.support import assert_same_rows, index_by, collect_rows, run_sql


def reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature element by element, running each full shuffle without early termination."""
    signature = [superminhash.EMPTY_SLOT] * num_slots
    draws = [
        superminhash.draw_slot_values(elements, rank, num_slots)
        for rank in range(num_slots)
    ]
    for element in range(len(elements)):
        permutation = [*range(num_slots)]
        for rank, (swaps, values) in enumerate(draws):
            permutation[rank], permutation[swaps[element]] = (
                permutation[swaps[element]],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], values[element]
            )
    return signature


def reference_shingles(text, size):
    words = split_words(lower_ascii(text))
    return {(*words[i : i + size],) for i in range(max(len(words) - size + 1, 1))} - {
        ()
    }


def changed(rng, words, count):
    indices = rng.sample(range(len(words)), count)
    return [
        generate_random_words(1, rng.random())[0] if i in indices else word
        for i, word in enumerate(words)
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each comparison round."""
    counts, original = [], minhash._similar
    monkeypatch.setattr(
        minhash,
        "_similar",
        lambda pairs, *args: counts.append(pairs.count()) or original(pairs, *args),
    )
    return counts


@pytest.mark.parametrize("slots", [1, 7, 256])
def test_early_termination_does_not_change_signatures(slots):
    rng = np.random.default_rng(slots)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 30, 400, 3000)
    ]
    assert superminhash.compute_signatures(sets, slots).tolist() == [
        reference_signature(elements, slots) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(2000, 40), dtype=np.uint64)
    left, right = (
        superminhash.compute_signatures([*part], 128)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.003)
        and estimates.var() < 0.6 * 0.5 * 0.5 / 128
    )


@pytest.mark.parametrize("links_at_once", [40, 10_000])
def test_union_find_matches_reference_across_batch_sizes(spark, links_at_once):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(150)] + [(-1, -i) for i in range(1, 60)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    actual = index_by(
        union_find.find_connected_components(
            create_local_df(spark, edges, "a long, b long"), links_at_once
        ),
        "node",
        "component",
    )
    undirected_edges = {*map(frozenset, edges)}
    expected = reference_connected_components(
        set().union(*edges), lambda a, b: {a, b} in undirected_edges
    )
    assert {
        node: min(other for other in actual if actual[other] == actual[node])
        for node in actual
    } == expected


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, jobs_sql.SIMILAR_DOCUMENTS)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(jobs.similar_documents(spark, data_dir), expected)


def test_clusters_near_threshold_match_exact_jaccard(spark, small_tasks, compared):
    rng, texts = random.Random(2), []
    for seed in range(8):
        variants = [generate_random_words(rng.choice([60, 100, 140]), seed)]
        for _ in range(40):
            variants.append(
                changed(rng, rng.choice(variants), rng.randint(1, 3))[
                    rng.randrange(4) :
                ]
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    sets = [reference_shingles(text, 5) for text in texts]
    components = reference_connected_components(
        range(len(sets)),
        lambda a, b: 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]),
    )
    assert 30 < len(set(components.values())) < 200
    actual = index_by(
        minhash.find_near_duplicate_groups(make_corpus(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == {
        i: (len(sets[i]), component_id) for i, component_id in components.items()
    } and all(compared)


def test_large_groups_and_boilerplate_need_under_two_comparisons_per_document(
    spark, compared
):
    rng = random.Random(3)
    original = generate_random_words(100, 1)
    boilerplate = generate_random_words(80, 2)
    near_duplicates = [original] * 500 + [
        changed(rng, original, rng.randint(1, 2)) for _ in range(1000)
    ]
    templated = [
        boilerplate + generate_random_words(20, 10 + seed) for seed in range(1000)
    ]
    groups = minhash.find_near_duplicate_groups(
        make_corpus(spark, map(" ".join, near_duplicates + templated))
    )
    assert index_by(groups, "doc_id", "component_id") == {
        i: 0 if i < 1500 else i for i in range(2500)
    }
    assert sum(compared) < 2 * 2000


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    words = generate_random_words(22)
    texts = [
        words,
        words[:19],
        ["x", *words[4:]],
        ["Two", "wörds"],
        ["two\x0b", "Wörds"],
        ["two", "wÖrds"],
        ["two"],
    ]
    groups = minhash.find_near_duplicate_groups(
        make_corpus(spark, map(" ".join, texts)), MinHashConfig(3, 0.85)
    )
    expected = [(20, 0), (17, 0), (17, 2), (1, 3), (1, 3), (1, 5), (1, 6)]
    assert index_by(groups, "doc_id", "n_shingles", "component_id") == dict(
        enumerate(expected)
    )
    assert (
        MinHashConfig(3, 0.85).miss_chance < 1e-8 and MinHashConfig().miss_chance < 1e-5
    )


def test_edge_case_rows(odd_docs):
    groups = sorted(
        (
            (*row.values(),)
            for row in collect_rows(minhash.find_near_duplicate_groups(odd_docs))
        ),
        key=str,
    )
    blank_rows = [(1, 0, 1), (2, 0, 2), (3, 0, 3)]
    duplicate_rows = [(4, 1, 4), (4, 1, 4), (5, 1, 5), (5, 1, 5)]
    assert groups == [*blank_rows, *duplicate_rows, (6, 69_996, 6), (None, 1, None)]
    input_rows = collect_rows(odd_docs)
    deduplicated = collect_rows(minhash.drop_near_duplicates(odd_docs))
    assert len(deduplicated) == 8 and all(row in deduplicated for row in input_rows)
    assert collect_rows(minhash.find_near_duplicate_groups(odd_docs.limit(0))) == []
