import random
from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations, pairwise, starmap

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    transform,
    trim,
)

from stockyard.llm import jobs, line_dedup, line_fingerprints, pigeonhole
from stockyard.llm.edit_distance import (
    is_within_edit_distance,
    edit_distance_lower_bounds,
    with_anchored_distance,
)
from stockyard.llm.line_dedup import SimilarityConfig
from stockyard.llm.union_find import DisjointSets
from stockyard.session import create_local_df
from tests.llm.support import (
    make_corpus,
    generate_random_words,
    reference_connected_components,
)
from tests.support import index_by


def edit_distance(a, b):
    offsets = np.arange(len(b) + 1)
    b_chars = np.array([*b], "U1")
    row = offsets
    for i, char in enumerate(a, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def is_similar(a, b):
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def find_all_similar_pairs(lines):
    """Yield the index pairs of all similar lines. The input must be sorted by length.

    Pruning is lossless: an edit changes the length by at most one and at most four of the longer line's 4-grams.
    """
    lengths = [*map(len, lines)]
    inverted_index = defaultdict(lambda: array("i"))
    for line_id, line in enumerate(lines):
        max_edits, ngram_counts = len(line) // 5, Counter(
            line[i : i + 4] for i in range(len(line) - 3)
        )
        min_id = bisect_left(lengths, len(line) - max_edits)
        posting_lists = [
            inverted_index[ngram, occurrence]
            for ngram, count in ngram_counts.items()
            for occurrence in range(count)
        ]
        candidate_ids = np.frombuffer(
            b"".join(
                postings[bisect_left(postings, min_id) :] for postings in posting_lists
            ),
            np.int32,
        )
        for candidate_id in min_id + np.flatnonzero(
            np.bincount(candidate_ids, minlength=line_id)[min_id:]
            >= len(posting_lists) - 4 * max_edits
        ):
            if is_within_edit_distance(line, lines[candidate_id], max_edits):
                yield candidate_id, line_id
        for postings in posting_lists:
            postings.append(line_id)


def plain_simhash(line):
    """Compute a reference SimHash by summing the bit weights one character at a time."""
    weights = np.einsum(
        "wp,wcb->pcb",
        line_fingerprints.COSINE_BASIS,
        line_fingerprints.projection_signs(),
    ).astype(int)
    boundaries = [(len(line) * segment + 8) // 16 for segment in range(17)]
    segments = [
        segment
        for segment, (start, end) in enumerate(pairwise(boundaries))
        for _ in range(start, end)
    ]
    return bytes(
        np.packbits(
            sum(
                weights[segment, ord(char) % 64]
                for segment, char in zip(segments, line, strict=True)
            )
            > 0
        )
    )


def add_typos(rng, line, typo_rate):
    positions = set(rng.sample(range(len(line)), int(typo_rate * len(line))))
    return "".join(
        rng.choice("abcdefghiklmnoprstuvw") if i in positions else char
        for i, char in enumerate(line)
    )


def apply_random_edits(rng, words, n_edits):
    words = [*words]
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_random_words(
            rng.randrange(2), rng.random()
        )
    return words


def test_keeps_first_line_of_each_connected_component(spark):
    rng, variants = random.Random(0), []
    for seed in range(6):
        cluster = [generate_random_words(rng.choice([8, 45]), seed)]
        for _ in range(14):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(1, 2))
            )
        # The reordered variants share all keys with the cluster, but are similar only to each other.
        variants += [*cluster, cluster[0][::-1], cluster[0][::-1] + cluster[0][:1]]
    lines = rng.choices([" ".join(words) for words in variants], k=200)
    components = reference_connected_components(dict.fromkeys(lines), is_similar)
    assert len(set(components.values())) < 0.8 * len(components)
    first_indices = {
        components[line]: i for i, line in reversed([*enumerate(lines)])
    }.values()
    docs = make_corpus(
        spark,
        ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)],
    )
    assert index_by(line_dedup.remove_repeated_lines(docs), "doc_id", "text") == {
        doc_id: "\n".join(lines[i] for i in sorted(first_indices) if i // 4 == doc_id)
        for doc_id in range(50)
    }


def test_high_recall_and_no_false_positives_against_exhaustive_search(
    spark, tiny_data_dir
):
    docs = jobs.read_table(spark, tiny_data_dir, "documents")
    lines_df = docs.select(
        "doc_id", posexplode(transform(split("text", "\n"), line_dedup.normalise))
    )
    lines_by_position = {
        (doc_id, line_no): line
        for doc_id, line_no, line in sorted(lines_df.collect())
        if line
    }
    lines = sorted({*lines_by_position.values()}, key=len)
    disjoint_sets = DisjointSets(len(lines))
    disjoint_sets.union(*np.array([*find_all_similar_pairs(lines)]).T)
    components = dict(
        zip(lines, disjoint_sets.find(np.arange(len(lines))), strict=True)
    )

    def find_duplicates(key_fn):
        return (
            lines_by_position.keys()
            - {
                key_fn(line): position
                for position, line in reversed(lines_by_position.items())
            }.values()
        )

    actual = {
        (row.key.id, line_no)
        for row in line_dedup.repeated_lines(docs).collect()
        for line_no in row.line_numbers
    }
    exact_dups = find_duplicates(str)
    near_dups = find_duplicates(components.get) - find_duplicates(str)
    assert (
        exact_dups <= actual <= exact_dups | near_dups
        and len(actual & near_dups) >= 0.95 * len(near_dups) > 10
    )


def test_detects_word_edits_and_typos_in_short_and_long_lines(spark):
    # The lines and their typos are synthetic test data.
    rng, pairs = random.Random(4), []
    for seed in range(240):
        words = generate_random_words(rng.choice([2, 5, 10, 20, 50, 120]), seed)
        misspelt = [
            word[:2] + "x" + word[3:] if i % 3 == 0 else word
            for i, word in enumerate(words)
        ]
        variant = (
            misspelt
            if seed % 2
            else apply_random_edits(rng, words, 1 + len(words) // 10)
        )
        pairs.append((" ".join(words), " ".join(variant)))
    assert 200 < sum(is_similar(*pair) for pair in pairs) < len(pairs)
    result = line_dedup.remove_repeated_lines(make_corpus(spark, map("\n".join, pairs)))
    assert index_by(result, "doc_id", "n_lines_removed") == {
        i: int(is_similar(*pair)) for i, pair in enumerate(pairs)
    }


def test_ignores_case_punctuation_and_whitespace_and_keeps_blank_lines(spark):
    texts = [
        "All rights reserved.\n\n---\nOwn\nown",
        "ALL  rights,\treserved!\r\n\n---\nÉté",
        "été",
        None,
        "",
    ]
    result = line_dedup.remove_repeated_lines(make_corpus(spark, texts))
    assert index_by(result, "doc_id", "text", "n_lines_removed") == {
        0: ("All rights reserved.\n\n---\nOwn", 1),
        1: ("\n---\nÉté", 1),
        2: ("", 1),
        3: (None, 0),
        4: ("", 0),
    }


def test_normalise_collapses_punctuation_whitespace_and_control_characters(spark):
    rng = random.Random(3)
    characters = "aZé7€   .,\t\x00\xa0\u2028。\U00010100\U0001e95e\U0001f600"
    lines = make_corpus(
        spark,
        ["".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(3000)],
    )
    expected = trim(regexp_replace(lower("text"), r"[\p{P}\p{Z}\p{Cc}]+", " "))
    assert lines.filter(line_dedup.normalise(lines.text) != expected).collect() == []


def test_fingerprints_match_reference_simhash_for_any_line_length():
    lines = [
        " ".join(f"w{i}" for i in range(n_words))
        for n_words in (1, 2, 3, 128, 10_000, 2**15, 70_000)
    ]
    lines += ["a", "é\U0001f600漢", "again and again"]
    fingerprints = [*line_fingerprints.fingerprints([line.encode() for line in lines])]
    assert [simhash for simhash, _ in fingerprints] == [*map(plain_simhash, lines)]
    assert fingerprints == [
        next(line_fingerprints.fingerprints([line.encode()])) for line in lines
    ]


@pytest.mark.parametrize("key_blocks", [2, 3, 4])
def test_fingerprints_within_guaranteed_hamming_distance_share_a_key(key_blocks):
    rng = random.Random(key_blocks)
    config = SimilarityConfig(key_blocks=key_blocks)
    keys = config.simhash_keys().keys
    for _ in range(2000):
        differing_blocks = set(rng.sample(range(32), config.certain_bits))
        assert any(differing_blocks.isdisjoint(key) for key in keys)


@pytest.mark.parametrize(("key_blocks", "tile_rows"), [(3, 1000), (2, 4), (0, 40)])
def test_tiled_near_pair_search_matches_brute_force(spark, key_blocks, tile_rows):
    rng = np.random.default_rng(0)
    keys = SimilarityConfig(key_blocks=key_blocks).simhash_keys()
    bits = np.repeat(rng.random((4, 256)) < 0.5, 30, axis=0) ^ (
        rng.random((120, 256)) < 0.14
    )
    blocks = np.packbits(bits, axis=1)
    lengths = rng.integers(70, 100, 120).tolist()
    rows = [
        (line_id, line_id // 2, lengths[line_id], bytes(blocks[line_id]))
        for line_id in range(120)
    ]
    lines = create_local_df(
        spark, rows, "line long, group long, length int, simhash binary"
    )
    expected = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if a // 2 != b // 2
        and 5 * min(lengths[a], lengths[b]) >= 4 * max(lengths[a], lengths[b])
        and (bits[a] != bits[b]).sum() <= 64
        and (blocks[a] == blocks[b]).reshape(2, 16).sum(axis=1).max() >= key_blocks
    ]
    routes = [*enumerate(keys.routes(120, tile_rows))]
    skewed_buckets = pigeonhole.find_skewed_buckets(lines, routes, tile_rows)
    assert (
        sorted(
            {
                *pigeonhole.find_near_pairs(
                    lines, routes, skewed_buckets, 0.8, spanning=False
                ).collect()
            }
        )
        == expected
    )


def test_shuffle_fan_out_is_constant_while_buckets_fit_in_a_tile():
    keys = SimilarityConfig().simhash_keys()
    line_counts = (10**6, 3 * 10**7, 6 * 10**7, 10**8)
    assert [
        len([*keys.routes(n_lines, pigeonhole.TILE_ROWS)]) for n_lines in line_counts
    ] == [28, 28, 28, 210]


def test_detects_scattered_typos_with_few_candidate_pairs_for_templated_lines(
    spark, monkeypatch
):
    # The lines and their typos are synthetic test data.
    rng = random.Random(5)
    candidate_counts = []
    verify_pairs = line_dedup._confirmed
    lines = [
        " ".join(generate_random_words(rng.choice([6, 15, 40, 100]), seed))
        for seed in range(600)
    ]
    near_dups = [
        f"{line}\n{add_typos(rng, line, (0.05, 0.1, 0.17)[i % 3])}"
        for i, line in enumerate(lines)
    ]
    template = "this page was generated by the archive tool for "
    templated = [
        template + " ".join(generate_random_words(5, seed))
        for seed in range(1000, 2000)
    ]
    monkeypatch.setattr(
        line_dedup,
        "_confirmed",
        lambda *args: candidate_counts.append(args[0].count()) or verify_pairs(*args),
    )
    removed_counts = index_by(
        line_dedup.remove_repeated_lines(make_corpus(spark, near_dups + templated)),
        "doc_id",
        "n_lines_removed",
    )
    assert sum(removed_counts[i] for i in range(600)) >= 0.9 * 600 and not any(
        removed_counts[i] for i in range(600, 1600)
    )
    assert sum(candidate_counts) < 0.05 * 1000 * 999 / 2


def test_edit_distance_fast_paths_are_exact(spark):
    rng, cases = random.Random(1), []
    for _ in range(300):
        words = rng.choices(["a", "ab", "b", "bé"], k=rng.randint(1, 7))
        a = " ".join(words)
        b = " ".join(apply_random_edits(rng, words, rng.randrange(4))) or "a"
        cases += [
            (a, b, edit_distance(a, b), True),
            (a, b, edit_distance(a, b) - 1, False),
        ]
    pairs = create_local_df(
        spark, cases, "a string, b string, edits int, expected boolean"
    )
    assert (
        pairs.filter(
            line_dedup.within_edit_distance(pairs.a, pairs.b, pairs.edits)
            != col("expected")
        ).collect()
        == []
    )


def test_edit_distance_early_termination_is_exact():
    rng = random.Random(8)
    for _ in range(300):
        a, b = ("".join(rng.choices("abé", k=rng.randrange(150))) for _ in range(2))
        distance = edit_distance(a, b)
        assert [
            is_within_edit_distance(a, b, distance + delta) for delta in (-9, -1, 0, 30)
        ] == [False, False, True, True]


def test_lower_bounds_never_exceed_edit_distance():
    rng = random.Random(9)
    pairs = [("", ""), ("a\0", "a\0"), ("a" * 200, "a" * 130), ("x" * 2000, "y")]
    for _ in range(300):
        line = "".join(
            rng.choices(rng.choice(["ab", "abi\0é漢\U0001f600 "]), k=rng.randrange(200))
        )
        pairs += [
            (line, add_typos(rng, line, 0.2)[rng.randrange(9) :]),
            (line, line[::-1]),
            (line, line),
        ]
    assert all(
        edit_distance_lower_bounds(*zip(*pairs, strict=True))
        <= [*starmap(edit_distance, pairs)]
    )
    assert not edit_distance_lower_bounds([""] * 100, [""] * 100).any()


def test_lower_bounds_prune_pairs_that_share_only_a_template():
    template = "this page was generated by the archive tool for "
    left, right = (
        [
            template + " ".join(generate_random_words(12, 2 * i + side))
            for i in range(1500)
        ]
        for side in (0, 1)
    )
    assert all(
        5 * edit_distance_lower_bounds(left, right)
        > np.maximum([*map(len, left)], [*map(len, right)])
    )


def test_avoids_quadratic_comparison_for_long_lines_with_scattered_edits(spark):
    rng = random.Random(2)
    words = rng.choices(["the", "of", *generate_random_words(50)], k=150_000)
    pair = create_local_df(
        spark,
        [(" ".join(words), " ".join(apply_random_edits(rng, words, 1500)))],
        "a string, b string",
    )
    assert (
        pair.filter(
            line_dedup.within_edit_distance(pair.a, pair.b, length("a") / 5)
        ).count()
        == 1
    )


def test_anchored_distance_is_a_tight_upper_bound(spark):
    rng = random.Random(6)
    line = " ".join(generate_random_words(500))
    misspelt = add_typos(rng, line, 0.15)
    unrelated = " ".join(generate_random_words(480, 1))
    candidates = [
        misspelt,
        misspelt[:900] + misspelt[1500:],
        unrelated[:700] + misspelt,
        unrelated,
        "x",
    ]
    pairs = [(line, candidate) for candidate in candidates] + [
        ("ab" * 900, "ab" * 400 + "c" + "ab" * 500)
    ]
    rows = [(i, 0, *pair) for i, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        spark, rows, "a long, b long, content_a string, content_b string"
    )
    estimates = index_by(with_anchored_distance(pairs_df), "a", "distance")
    assert all(
        exact <= estimates[i] <= 1.05 * exact + 4
        for i, exact in enumerate(starmap(edit_distance, pairs))
    )


def test_removes_megabyte_near_duplicate_with_frequent_typos(spark):
    line = " ".join(generate_random_words(143_000))
    result = line_dedup.remove_repeated_lines(
        make_corpus(spark, [line, add_typos(random.Random(7), line, 0.07)])
    )
    assert index_by(result.drop("text"), "doc_id", "n_lines_removed") == {0: 0, 1: 1}


def test_handles_empty_corpus_and_overwrites_existing_count_column(spark):
    result = line_dedup.remove_repeated_lines(
        make_corpus(spark, []).withColumn("n_lines_removed", lit("mine"))
    )
    assert result.collect() == [] and result.dtypes[2:] == [("n_lines_removed", "int")]
