import random
from collections import Counter

import numpy as np
import pytest

from stockyard.llm import jobs, label_model, quality
from tests.llm.support import make_corpus, split_words
from tests.support import index_by, load_rows, collect_rows

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_and_predictions_agree_with_held_out_labels(
    spark, data_dir
):
    rows = collect_rows(jobs.document_quality(spark, data_dir))
    texts = index_by(load_rows(data_dir, "documents"), "doc_id", "text")
    assert index_by(rows, "doc_id", *BASE_SIGNALS) == {
        doc_id: plain_signals(text) for doc_id, text in texts.items()
    }
    assert not any(row["kept"] for row in rows if row["base_failed"])
    predictions = index_by(rows, "doc_id", "kept")
    labels = load_rows(data_dir, "labels")
    bad, good = (
        [predictions[label["doc_id"]] for label in labels if label["quality"] == value]
        for value in (0, 1)
    )
    assert sum(good) > 0.95 * len(good) and sum(bad) < 0.1 * len(bad)


def reference_posteriors(votes):
    """Run expectation-maximisation over per-document votes, using the label model's initialisation and priors."""
    one_hot = np.array(votes)[..., None] == [-1, 0, 1]
    p_good = (np.array(votes) >= 0).all(axis=1).astype(float)
    for _ in range(200):
        joint = []
        for posterior, pseudocounts in ((p_good, [1, 1, 4]), (1 - p_good, [4, 1, 1])):
            counts = np.tensordot(posterior, one_hot, 1) + pseudocounts
            likelihood = (
                (one_hot * counts / counts.sum(axis=1, keepdims=True))
                .sum(axis=2)
                .prod(axis=1)
            )
            joint.append((posterior.sum() + 1) * likelihood)
        p_good = joint[0] / sum(joint)
    return p_good


def test_posteriors_and_predictions_match_reference(spark, tiny_data_dir):
    votes = index_by(
        quality.score_quality(jobs.read_table(spark, tiny_data_dir, "documents"))[0],
        "doc_id",
        "votes",
    )
    expected = dict(zip(votes, reference_posteriors([*votes.values()]), strict=True))
    for row in collect_rows(jobs.document_quality(spark, tiny_data_dir)):
        assert row["quality"] == pytest.approx(expected[row["doc_id"]], abs=1e-4)
        assert row["kept"] == (
            expected[row["doc_id"]] >= 0.5 and not row["base_failed"]
        )


def test_signals_match_reference_for_repetitive_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices(["a", "b", "a\n", "😀#"], [9, 3, 1, 1], k=rng.randrange(50))
        )
        for _ in range(200)
    ]
    texts += [
        "x " * 8,
        "x " * 9,
        "a\r\na\n \n \na\r\n",
        "\N{NO-BREAK SPACE}",
        "ha " * 50_000,
    ]
    actual = index_by(
        quality.compute_signals(make_corpus(spark, texts)), "doc_id", *BASE_SIGNALS
    )
    assert actual == dict(enumerate(map(plain_signals, texts)))


def test_label_model_recovers_accuracies_and_downweights_weak_rule():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.6]

    def sample_votes(label):
        return tuple(
            0 if rng.random() < 0.3 else label if rng.random() < p else -label
            for p in accuracies
        )

    model = label_model.fit(
        Counter(sample_votes(rng.choice([1, 1, 1, -1])) for _ in range(40_000)),
        len(accuracies),
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.75, abs=0.015)
    p_strong_positive, p_strong_negative = model.posteriors(
        [(1, 1, 0, -1), (-1, 0, 0, 1)]
    )
    assert p_strong_positive > 0.9 and p_strong_negative < 0.5


def test_edge_case_rows(odd_docs):
    rows = collect_rows(quality.score_quality(odd_docs)[0])
    assert sorted(row["n_words"] for row in rows) == [0, 0, 0, 2, 2, 2, 2, 3, 70_000]
    assert all(
        0 <= row["quality"] <= 1 and (row["n_words"] or max(row["votes"]) <= 0)
        for row in rows
    )
    scored_df, model = quality.score_quality(odd_docs.limit(0))
    assert collect_rows(scored_df) == [] and model.good_share == 0.5
