"""PII tests. All addresses, numbers and secrets are synthetic or are examples published in the relevant standards."""

import base64
import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from stockyard.llm import jobs, pii
from tests.llm.support import make_corpus
from tests.support import index_by, load_rows, collect_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2])
        + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def detect_pii_spans(spark, *texts):
    rows = collect_rows(pii.detect_pii(make_corpus(spark, texts)))
    return [
        [
            (s["kind"], row["text"][s["start"] : s["end"]], s["score"])
            for s in row["pii_spans"]
        ]
        for row in rows
    ]


def test_base_spans_match_reference_detectors(spark, data_dir, tmp_path):
    rng = random.Random(0)
    parts = [
        "a",
        "b.c",
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        "(",
        "1",
        "0255",
        "256",
        ".1.2",
        "4111 1111",
        "11111111",
        "😀",
    ]
    texts = [row["text"] for row in load_rows(data_dir, "documents")]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(3000)] + [
        None,
        "a@b.c_d@e.f",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = collect_rows(jobs.personal_data_spans(spark, str(tmp_path)))
    assert len(rows) == len(texts) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in REFERENCE_DETECTORS
    )
    for row in rows:
        text, spans = texts[row["doc_id"]] or "", []
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items():
            kind_spans = [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            assert row[f"n_{kind}"] == len(kind_spans)
            spans += kind_spans
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [span for span in row["spans"].split(",") if span in spans] == spans


def test_ibans_and_cards_require_valid_checksums(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32",
        "GB83 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034 EUR",
    ]
    texts.append("4111111111111112")
    assert detect_pii_spans(spark, *texts) == [
        [("iban", texts[0], 0.8)],
        [],
        [("iban", texts[2][:-4], 0.8)],
        [],
    ]


def test_adjacent_card_numbers_are_detected_separately(spark):
    cards = ["4111111111111111", "5500 0000 0000 0004"]
    assert detect_pii_spans(spark, " ".join(cards)) == [
        [("card", card, 0.5) for card in cards]
    ]


def test_context_adjusts_scores_without_dropping_base_spans(spark):
    texts = [
        "Call 202-555-0143",
        "Part 202-555-0143",
        "SSN 078-05-1120",
        "Order 078-05-1120",
        "version 1.2.3.4",
    ]
    assert detect_pii_spans(spark, *texts, "host 2001:db8::1 at 12:30:45") == [
        [("phone", "202-555-0143", 0.7)],
        [],
        [("ssn", "078-05-1120", 0.8)],
        [],
        [("ip", "1.2.3.4", 0.4)],
        [("ip", "2001:db8::1", 0.9)],
    ]


def test_redacts_secrets_and_preserves_key_names_and_placeholders(spark):
    # These are all dummy credentials.
    secret = "madeUp0Value1For2Tests"
    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    secrets_by_template = {
        'é token = "{}" and more': secret,
        '{{"API_KEY": "{}"}}': secret,
        "Authorization: Bearer {}": secret,
        "postgres://kim:{}@localhost/stock": "invented",
        "token={}": f"{header}.e30.bWFkZVVw",
        "before\n{}\nafter": "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-----END MADE UP PRIVATE KEY-----",
    }
    non_secrets = [
        'token = "XXXXXXXX00000000"',
        "password: forgotten",
        f"name = {secret}",
        f"example key: {secret}",
    ]
    non_secrets += ["eyJhIjoxfQ.e30.x", "eyJab.c.d", "http://localhost:8080/a"]
    redacted = pii.redact(
        make_corpus(
            spark,
            [text.format(value) for text, value in secrets_by_template.items()]
            + non_secrets,
        )
    )
    assert [row["text"] for row in collect_rows(redacted)] == [
        text.format("[SECRET]") for text in secrets_by_template
    ] + non_secrets


def test_incomplete_secrets_are_scanned_in_linear_time(spark):
    prefixes = [
        "eyJ",
        "token=",
        "key=a",
        "Bearer ",
        "://a:b",
        "-----BEGIN PRIVATE KEY-----\nAAAA",
    ]
    assert not any(
        detect_pii_spans(spark, *[prefix * 10**5 + " @ 1" for prefix in prefixes])
    )


def test_overlapping_spans_are_redacted_once(spark):
    redacted = pii.redact(
        make_corpus(spark, ["é to me@192.0.2.1, or +1 202 555 0143.", None, ""])
    )
    assert index_by(redacted, "doc_id", "text") == {
        0: "é to [EMAIL], or [PHONE].",
        1: None,
        2: "",
    }


def test_long_character_runs_are_scanned_in_linear_time(spark):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6 + ".2.3",
        "+1" + " " * 10**6,
        "1 " * 10**5 + "me@example.org",
    ]
    assert detect_pii_spans(spark, *texts) == [
        [],
        [],
        [],
        [("email", "me@example.org", 0.9)],
    ]


def test_edge_case_rows(odd_docs):
    assert collect_rows(pii.detect_pii(odd_docs)) == [
        row | {"pii_spans": []} for row in collect_rows(odd_docs)
    ]
    assert collect_rows(pii.detect_pii(odd_docs.limit(0))) == []
