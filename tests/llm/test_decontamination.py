import hashlib
import random
import re

import pytest

from stockyard.llm import decontamination, jobs
from stockyard.session import create_local_df
from tests.llm.support import make_corpus, generate_random_words, lower_ascii
from tests.support import index_by, load_rows, collect_rows


def words_of(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_hits(texts, items):
    """Yield the word count, matched word positions and matching benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        hit_positions = sorted(
            {position for span in spans for position in range(*span)}
        )
        yield len(words), hit_positions, {
            item_id for start, end in spans for item_id in ngram_index[words[start:end]]
        } - {None}


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_contamination_job_matches_brute_force_reference(spark, data_dir):
    texts = index_by(load_rows(data_dir, "documents"), "doc_id", "text")
    items = index_by(load_rows(data_dir, "benchmark"), "item_id", "text").items()
    expected = {}
    for doc_id, (n_words, hit_positions, item_ids) in zip(
        texts, reference_hits(texts.values(), items), strict=True
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc_id] = (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            0 < 20 * len(hit_positions) >= n_words,
        )
    result = jobs.benchmark_contamination(spark, data_dir)
    assert index_by(result, *result.columns) == expected and any(
        row[-1] for row in expected.values()
    )


@pytest.mark.parametrize("gram_words", [3, 8, 13])
def test_detects_all_ngram_matches_in_repetitive_text(spark, gram_words):
    rng = random.Random(gram_words)
    # The long words have the same length, prefix and suffix.
    vocabulary = ["a", "A,", "É", "beginning1ofthesame", "beginning2ofthesame"]

    def generate_text(length):
        return " ".join(rng.choices(vocabulary, [4, 4, 3, 1, 1], k=length))

    items = [
        (i, generate_text(length))
        for i, length in enumerate([0, 5, 9, 12, 13, 14, 30, 60, 60])
    ]
    items += [
        (7, generate_text(20)),
        (None, generate_text(20)),
        (20, None),
        (21, "a " * 20),
    ]
    texts = [generate_text(rng.randrange(150)) for _ in range(150)] + [
        item_text for _, item_text in items
    ]
    actual = decontamination.detect_contamination(
        make_corpus(spark, texts), benchmark(spark, items), gram_words=gram_words
    )
    actual = index_by(actual, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids")
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        reference_hits(texts, items)
    ):
        starts, ends = [p for p in hit_positions if p - 1 not in hit_positions], [
            p + 1 for p in hit_positions if p + 1 not in hit_positions
        ]
        spans = [
            {"start": start, "end": end}
            for start, end in zip(starts, ends, strict=True)
        ]
        assert actual[doc_id] == (n_words, len(hit_positions), spans, sorted(item_ids))


def test_drops_at_five_percent_overlap_and_ignores_twelve_word_matches(spark):
    item_words = generate_random_words(20)
    filler = generate_random_words(248, seed=1)
    texts = [
        " ".join(words)
        for words in (
            filler[:247] + item_words[7:],
            filler + item_words[7:],
            item_words[:12],
            item_words[12:],
        )
    ]
    clean_docs = decontamination.drop_contaminated(
        make_corpus(spark, texts), benchmark(spark, [(1, " ".join(item_words))])
    )
    assert sorted(row["doc_id"] for row in collect_rows(clean_docs)) == [1, 2, 3]


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_docs):
    def collect_hits(docs, items):
        rows = collect_rows(
            decontamination.detect_contamination(docs, benchmark(spark, items))
        )
        return len(rows), sorted(
            (str(row["doc_id"]), row["contaminated"]) for row in rows if row["n_hit"]
        )

    expected = [("4", True), ("4", True), ("6", False), ("None", True)]
    assert collect_hits(
        odd_docs, [(1, "Twice!"), (2, "w69998 w69999"), (3, "an id")]
    ) == (9, expected)
    assert collect_hits(odd_docs, []) == (9, [])
    assert collect_hits(odd_docs.limit(0), [(1, "twice")]) == (0, [])
