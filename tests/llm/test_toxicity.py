"""Toxicity tests. The insults and their obfuscated forms are synthetic test data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stockyard.llm import deobfuscation, jobs, toxicity
from stockyard.session import create_local_df
from tests.llm.support import make_corpus
from tests.support import index_by, load_rows, collect_rows

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "1o5er": "loser",
    "m o r o n": "moron",
    "w.o.r.t.h.l.e.s.s": "worthless",
    "paaaathetiiiic": "pathetic",
    "d-1-s-g-u-5-t-i-n-g": "disgusting",
    "ｓｃｕｍ": "scum",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return jobs.fit_toxicity_model(
        spark, jobs.read_table(spark, data_dir, "documents"), data_dir
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    lengths = [1, 6, 3, 5]
    symbols = rng.integers(3, size=(sum(lengths), 4))
    ngram_costs = rng.random(32**4).astype(np.float32)
    costs = np.where(
        rng.random(symbols.shape) < [1, 0.5, 0.7, 0.3],
        rng.random(symbols.shape),
        np.inf,
    )
    starts = np.cumsum([0, *lengths[:-1]])
    contexts = rng.integers(32**3, size=len(lengths))
    best_paths = deobfuscation.viterbi(
        symbols, costs, np.isin(range(sum(lengths)), starts), contexts, ngram_costs
    )

    def path_cost(path, start, state):
        total = 0
        for position, candidate in enumerate(path, start):
            total += costs[position, candidate]
            if candidate != 1:
                ngram = state * 32 + symbols[position, candidate]
                total = total + ngram_costs[ngram]
                state = ngram % 32**3
        return total

    for start, length, context in zip(starts, lengths, contexts, strict=True):
        min_cost = min(
            path_cost(path, start, context) for path in product(range(4), repeat=length)
        )
        assert path_cost(
            best_paths[start : start + length], start, context
        ) == pytest.approx(min_cost)


def test_long_obfuscated_span_is_decoded_as_one_sequence(model):
    """Each digit decodes to itself or a letter. Adjacent digits always differ, so none can be dropped as a repeat."""
    rng, (alphabet, ngram_costs) = random.Random(1), vars(model.deobfuscator).values()
    text = "".join(
        rng.choice(["0135", "4679"][position % 2]) for position in range(1000)
    )
    paths = {0: (0.0, "")}
    for char in text + "\n\n\n":
        next_paths = {}
        for (state, (cost, prefix)), candidate in product(
            paths.items(), char + deobfuscation.LOOKALIKES.get(char, "")
        ):
            ngram = state * 32 + int(alphabet.symbols(ord(candidate)))
            path = (
                cost + 2.0 * (candidate != char) + float(ngram_costs[ngram]),
                prefix + candidate,
            )
            next_paths[ngram % 32**3] = min(path, next_paths.get(ngram % 32**3, path))
        paths = next_paths
    assert model.deobfuscator.restore([text.encode()]) == [paths[0][1].strip()]


@pytest.mark.parametrize("part_positions", [1, 2, 7, 128])
def test_viterbi_result_is_independent_of_chunk_size(monkeypatch, part_positions):
    rng = np.random.default_rng(2)
    is_first = np.isin(range(900), [0, 1, 8, 136, 393])
    symbols = rng.integers(3, size=(900, 4))
    ngram_costs = rng.random(32**4).astype(np.float32)
    costs = np.where(
        rng.random(symbols.shape) < [1, 0.5, 0.7, 0.3],
        rng.random(symbols.shape),
        np.inf,
    )

    def decode(chunk_size):
        monkeypatch.setattr(deobfuscation, "_PART_POSITIONS", chunk_size)
        return deobfuscation.viterbi(
            symbols, costs, is_first, np.arange(5), ngram_costs
        ).tolist()

    assert decode(part_positions) == decode(1000)


def test_document_score_is_max_passage_score(spark, model, data_dir):
    def reference_score(text):
        hits = [
            *zip(
                *toxicity.find_features(
                    model.deobfuscator, model.cues, [text.encode()]
                )[1:],
                strict=True,
            )
        ]
        starts = {
            offset + shift
            for offset, _ in hits
            for shift in (0, 1 - model.passage_chars)
        }
        passages = [
            Counter(
                feature
                for offset, feature in hits
                if 0 <= offset - start < model.passage_chars
            )
            for start in starts
        ]
        passage_scores = [
            sum(
                model.weights[feature] * (3 + count) / 4
                for feature, count in counts.items()
            )
            for counts in passages
        ]
        return 1 / (1 + np.exp(-model.bias - max(passage_scores, default=0)))

    docs = jobs.read_table(spark, data_dir, "documents").withColumn(
        "toxicity", lit("mine")
    )
    rows = collect_rows(toxicity.with_toxicity(docs, model))
    assert [row["toxicity"] for row in rows] == pytest.approx(
        [reference_score(row["text"]) for row in rows], abs=1e-12
    )
    assert collect_rows(toxicity.with_toxicity(docs.limit(0), model)) == []


def test_appending_text_never_lowers_score_and_clean_text_stays_below_threshold(
    model, data_dir
):
    texts = [row["text"].encode() for row in load_rows(data_dir, "documents")]
    scores = dict(zip(texts, model.scores(texts), strict=True))
    toxic_texts = [
        text for text in scores if scores[text] >= toxicity.DEFAULT_THRESHOLD
    ]
    clean_text = b"\n\n\n".join(text for text in scores if scores[text] < 0.2)
    assert (
        len(clean_text) > 1_000_000
        and model.scores([clean_text]) < toxicity.DEFAULT_THRESHOLD
    )
    assert all(
        model.scores([text + b"\n\n\n" + clean_text[:100_000]]) >= scores[text]
        for text in toxic_texts
    )
    short_score, long_score = model.scores([b"idiot " * 5, b"idiot " * 50_000])
    assert toxicity.DEFAULT_THRESHOLD <= short_score <= long_score


def test_deobfuscator_restores_obfuscated_words_and_only_lowercases_plain_text(
    spark, model
):
    plain = ["", "The end of it.", "of 174.91.180.241 and", "漢字 𠀀 😀"]
    docs = make_corpus(
        spark, [*[f"the {word} of" for word in OBFUSCATED_WORDS], *plain]
    )
    restored = [
        text
        for (text,) in docs.select(model.deobfuscator.restored(col("text"))).collect()
    ]
    assert restored == [
        *[f"the {word} of" for word in OBFUSCATED_WORDS.values()],
        *map(str.lower, plain),
    ]


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    labels = index_by(load_rows(data_dir, "labels"), "doc_id", "toxic")
    rows = collect_rows(jobs.toxicity_scores(spark, data_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    clean, toxic = (
        [r["predicted"] for r in rows if r["held_out"] and labels.get(r["doc_id"]) == i]
        for i in (0, 1)
    )
    assert np.mean(toxic) >= 0.8 and np.mean(clean) <= 0.02


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    clean_text = " ".join(
        random.Random(0).choices(["the", "of", "and", "that", "with"], k=50_000)
    )
    docs = make_corpus(
        spark, [clean_text, f"{clean_text} {' and '.join(OBFUSCATED_WORDS)}"]
    )
    assert [
        row["doc_id"] for row in collect_rows(toxicity.drop_toxic(docs, model))
    ] == [0]


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 1)], [(1, 1), (2, None), (None, 1), (4, 0), (4, 1), (5, 1), (6, 0)]],
)
def test_edge_case_rows_and_labels(spark, odd_docs, labels):
    model = toxicity.fit(
        odd_docs, create_local_df(spark, labels, "doc_id long, toxic int")
    )
    scores = [
        row["toxicity"] for row in collect_rows(toxicity.with_toxicity(odd_docs, model))
    ]
    assert (
        len(scores) == 9
        and 0 < scores[0] == scores[1] == min(scores) < toxicity.DEFAULT_THRESHOLD
    )
