import zlib
from dataclasses import replace
from itertools import batched

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stockyard.llm import gru, jobs, language_id
from tests.llm.support import make_corpus
from tests.support import index_by, load_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark, tiny_data_dir):
    return language_id.fit(
        jobs.read_table(spark, tiny_data_dir, "documents"), updates=60
    )


def reference_probabilities(weights, sequence):
    """Compute class probabilities with a naive GRU forward pass, one byte and one direction at a time."""
    logits = np.tile(weights.bias.T.astype(float), (len(sequence), 1))
    for direction, positions in enumerate(
        [range(len(sequence)), reversed(range(len(sequence)))]
    ):
        hidden_state = np.zeros(weights.inputs.shape[-1])
        for position in positions:
            input_proj = weights.inputs[:, 256 * direction + sequence[position]]
            hidden_proj = hidden_state @ weights.recurrent[:, direction]
            update_gate, reset_gate = (
                0.5 + 0.5 * gate / (1 + abs(gate))
                for gate in (input_proj + hidden_proj)[:2]
            )
            candidate = input_proj[2] + reset_gate * hidden_proj[2]
            hidden_state = update_gate * hidden_state + (
                1 - update_gate
            ) * candidate / (1 + abs(candidate))
            logits[position] += weights.outputs[direction] @ hidden_state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize("window_bytes", [None, 128])
def test_probabilities_match_reference_forward_pass(
    spark, model, tiny_data_dir, window_bytes
):
    texts = [
        row["text"][: 40 * i + 9]
        for i, row in enumerate(load_rows(tiny_data_dir, "documents")[:12])
    ]
    predictions = language_id.identify_language(
        make_corpus(spark, texts), replace(model, window_bytes=window_bytes)
    )
    for row, text in zip(
        collect_rows(predictions), map(str.encode, texts), strict=True
    ):
        windows = batched(text, window_bytes or len(text))
        expected = np.vstack(
            [reference_probabilities(model.weights, window) for window in windows]
        ).mean(axis=0)
        assert [prob for _, prob in row["language"]["probabilities"]] == pytest.approx(
            expected, abs=1e-4
        )


def test_training_samples_all_parts_of_long_documents(spark):
    train_docs = make_corpus(
        spark,
        ["".join(letter * 9000 for letter in letters) for letters in ("aceg", "bdfh")],
    )
    trained_model = language_id.fit(
        train_docs.withColumn("lang", col("doc_id").cast("string")), updates=30
    )
    eval_docs = make_corpus(spark, [letter * 50 for letter in "abcdefgh"]).withColumn(
        "language", lit("mine")
    )
    assert [
        row["language"]["lang"]
        for row in collect_rows(language_id.identify_language(eval_docs, trained_model))
    ] == ["0", "1"] * 4


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *[param.astype(np.float64) for param in gru.init_weights(3, 2, rng)]
    )
    sequences = rng.integers(3, size=(6, 4)).astype(np.uint8)
    labels = rng.integers(2, size=(6, 4))
    sequences[4:, 0] = gru.PAD

    def compute_loss():
        true_class_probs = np.take_along_axis(
            gru.probabilities(weights, sequences), labels[None], axis=0
        )[0]
        return -np.log(true_class_probs[sequences != gru.PAD]).mean()

    for param, gradient in zip(
        weights, gru.compute_gradients(weights, sequences, labels), strict=True
    ):
        step = 1e-6 * rng.normal(size=param.shape)
        param += step
        loss_plus = compute_loss()
        param -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )
        param += step


def test_gru_ignores_padding_and_uses_bidirectional_context():
    weights = gru.init_weights(4, 2, np.random.default_rng(0))

    def score_second_byte(*sequence):
        return gru.probabilities(weights, np.array(sequence, np.uint8)[:, None])[
            0, 1, 0
        ]

    assert score_second_byte(1, 2, 3) == pytest.approx(
        score_second_byte(1, 2, 3, gru.PAD, gru.PAD), abs=1e-6
    )
    assert (
        score_second_byte(9, 2, 3)
        != score_second_byte(1, 2, 3)
        != score_second_byte(1, 2, 9)
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    true_labels = index_by(load_rows(data_dir, "documents"), "doc_id", "lang")
    rows = collect_rows(jobs.document_languages(spark, data_dir))
    assert index_by(rows, "doc_id", "held_out") == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_labels
    }
    assert all(0 < row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_spans_and_scores_cover_entire_mixed_language_text(spark, model, data_dir):
    documents = load_rows(data_dir, "documents")
    german, french = (
        " ".join(row["text"][:200] for row in documents if row["lang"] == lang)
        for lang in ("de", "fr")
    )
    text = german[:3000] + french[:9000]
    docs = make_corpus(spark, ["", text])
    empty_doc, mixed_doc = collect_rows(
        language_id.label_language_spans(
            language_id.identify_language(docs, model), model
        )
    )
    labels = [
        span["lang"]
        for span in mixed_doc["language_spans"]
        for _ in range(span["start"], span["end"])
    ]
    assert empty_doc["language_spans"] == [] and len(labels) == len(text.encode())
    assert labels[:3000].count("de") > 2700 and labels[-9000:].count("fr") > 8100
    assert mixed_doc["language"]["lang"] == "fr"
    assert dict(mixed_doc["language"]["probabilities"])["de"] == pytest.approx(
        0.25, abs=0.05
    )


def test_handles_edge_case_rows(spark, model, odd_docs):
    predictions = [
        row["language"]["lang"]
        for row in collect_rows(language_id.identify_language(odd_docs, model))
    ]
    assert (
        predictions[:3] == ["und"] * 3
        and set(predictions[3:]) <= set(model.languages)
        and len(predictions) == 9
    )
    (numeric_doc,) = collect_rows(
        language_id.identify_language(make_corpus(spark, ["12 + 3"]), model)
    )
    assert numeric_doc["language"] == {"lang": "und", "score": 0, "probabilities": []}
    assert language_id.fit(odd_docs, updates=1).languages == ("de", "en")


def test_model_fit_on_empty_input_predicts_undetermined(odd_docs):
    untrained_model = language_id.fit(odd_docs.limit(0))
    assert {
        row["language"]["lang"]
        for row in collect_rows(
            language_id.identify_language(odd_docs, untrained_model)
        )
    } == {"und"}
    assert (
        collect_rows(language_id.identify_language(odd_docs.limit(0), untrained_model))
        == []
    )
