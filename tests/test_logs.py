import csv
import itertools
import json
import re
from functools import cache

import pytest

from stockyard.functions.text import has_any_token
from stockyard.operators.log_search import union_indices
from stockyard.plans import logs as jobs
from stockyard.session import create_local_df
from tests.builders import make_document
from tests.support import index_by, load_rows, collect_rows, when, write_tables


@cache
def edits(a, b):
    """Return the restricted Damerau-Levenshtein distance, in which no character is edited twice."""
    if not a or not b:
        return len(a + b)
    costs = [
        edits(a[1:], b) + 1,
        edits(a, b[1:]) + 1,
        edits(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edits(a[2:], b[2:]) + 1)
    return min(costs)


@pytest.mark.parametrize(
    ("query", "allowed"),
    [("ab", 0), ("abc", 1), ("abcab", 1), ("abcabc", 2), ("aabcca", 2)],
)
def test_fuzzy_matching_agrees_with_edit_distance_on_all_short_words(
    spark, query, allowed
):
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in itertools.product("abc", repeat=length)
    ]
    matches_df = create_local_df(
        spark, [(word,) for word in words], "word string"
    ).filter(has_any_token(["word"], query, fuzzy=True))
    assert {row["word"] for row in collect_rows(matches_df)} == {
        word for word in words if edits(word, query) <= allowed
    }


def test_fuzzy_search_matches_brute_force(spark, data_dir):
    hits = []
    for row in load_rows(data_dir, "log_documents"):
        text = " ".join(
            row[name] or "" for name in ("message", "description", "title", "logger")
        )
        if any(
            edits(token, "timeout") <= 2 or edits(token, "jam") <= 1
            for token in re.findall(r"\w+", text.lower())
        ):
            hits.append(
                (-row["logged_at"].timestamp(), row["index_name"], row["doc_id"])
            )
    actual = index_by(
        jobs.log_fuzzy_search(spark, data_dir, size=300),
        "rank_no",
        "index_name",
        "doc_id",
        "total_hits",
    )
    assert actual == {
        rank: (*hit[1:], len(hits))
        for rank, hit in enumerate(sorted(hits)[:300], start=1)
    }


def test_text_search_matches_whole_tokens_and_caps_page_size(spark, tmp_path):
    texts = [
        "read-TIMEOUT (slow)",
        "timeout_limit",
        "timeouts",
        "x" * 50_000 + " Kühlraum",
        "kuhlraum",
        None,
    ]
    documents = [make_document(i, title=text) for i, text in enumerate(texts)]
    input_dir = write_tables(
        tmp_path,
        log_documents=documents
        + [make_document(i, index_name="audit") for i in range(1200)],
    )
    hits_df = jobs.log_text_search(
        spark, input_dir, text="timeout, KÜHLRAUM", filters=None
    )
    assert index_by(hits_df, "doc_id", "rank_no") == {"0": 1, "3": 2}
    page = collect_rows(
        jobs.log_text_search(
            spark, input_dir, text=None, filters=None, indices=["audit"], size=5000
        )
    )
    assert (len(page), page[0]["total_hits"]) == (1000, 1200)


def test_export_preserves_special_characters(spark, tmp_path):
    # Synthetic edge cases that incorrect CSV quoting, escaping or trimming would corrupt.
    texts = [
        'a, "b"',
        "one\ntwo",
        "one\r\ntwo\r",
        "  padded\t",
        "back\\",
        '\\"',
        "货架 ü",
        "#note",
        '"',
        '""',
        "null",
        "\x00",
    ]
    documents = [
        make_document(
            i,
            level="error",
            message=text,
            tags=[text, None],
            logged_at=when(microseconds=i),
        )
        for i, text in enumerate(texts)
    ]
    output = tmp_path / "out"
    exported_df = jobs.log_search_export(
        spark, write_tables(tmp_path, log_documents=documents), output=output
    )
    assert index_by(exported_df, "logged_at", "message", "title", "tags_json") == {
        row["logged_at"]: (
            row["message"],
            "",
            json.dumps(row["tags"], separators=(",", ":"), ensure_ascii=False),
        )
        for row in documents
    }

    (csv_file,), (json_file,) = output.rglob("*.csv"), output.rglob("*.json")
    with csv_file.open(newline="", encoding="utf-8") as file:
        csv_rows = list(csv.DictReader(file))
    assert list(csv_rows[0]) == sorted(csv_rows[0]) and len(csv_rows[0]) == 15
    assert [row["message"] for row in csv_rows] == texts[::-1]
    assert [
        json.loads(line)["message"] for line in json_file.read_bytes().splitlines()
    ] == texts[::-1]


def test_aggregation_levels_nest_in_any_order(spark, tmp_path):
    documents = [
        make_document(1, tags=["a", "a", "b", None], processing_time_ms=10),
        make_document(2, tags=["b", "c"], processing_time_ms=30),
        make_document(3, tags=["c"], logged_at=when(hours=2)),
    ]
    levels = [
        {
            "kind": "date_histogram",
            "field": "logged_at",
            "name": "hour",
            "count_as": "in_hour",
        },
        {"kind": "terms", "field": "tags", "size": 2, "count_as": "tagged"},
    ]
    input_dir = write_tables(tmp_path, log_documents=documents)
    buckets_df = jobs.log_nested_aggregation(
        spark,
        input_dir,
        levels=levels,
        statistics={"mean": ("avg", "processing_time_ms")},
    )
    assert sorted(tuple(row.values()) for row in collect_rows(buckets_df)) == [
        (when(), "a", 2, 1, 10),
        (when(), "b", 2, 2, 20),
        (when(hours=2), "c", 1, 1, None),
    ]


def test_union_indices_merges_different_schemas(spark):
    indices = {
        "logs": create_local_df(spark, [("slow",)], "message string"),
        "audit": create_local_df(spark, [(3,)], "shelf int"),
    }
    assert index_by(union_indices(indices), "index_name", "message", "shelf") == {
        "logs": ("slow", None),
        "audit": (None, 3),
    }


def test_boolean_search_honors_requested_size_and_nulls_pass_only_exclusions(
    spark, tmp_path
):
    matching_fields = {"processing_time_ms": 100, "level": "error"}
    documents = [make_document(i, **matching_fields) for i in range(1200)] + [
        make_document("tagged", processing_time_ms=101, tags=["retry"]),
        make_document("fast", **matching_fields | {"processing_time_ms": 99}),
        make_document("no level", processing_time_ms=100),
        make_document("forbidden", source="gateway", **matching_fields),
    ]
    hits = collect_rows(
        jobs.log_boolean_search(
            spark, write_tables(tmp_path, log_documents=documents), size=5000
        )
    )
    assert (len(hits), hits[0]["doc_id"], hits[0]["total_hits"]) == (
        1201,
        "tagged",
        1201,
    )


def test_fuzzy_search_supports_time_range_sorting_and_export(spark, tmp_path):
    documents = [
        make_document(day, message="tiemout", level="error", logged_at=when(days=day))
        for day in range(4)
    ]
    input_dir = write_tables(tmp_path, log_documents=documents)
    hits_df = jobs.log_fuzzy_search(
        spark, input_dir, start=when(days=1), end=when(days=2), sort=["logged_at"]
    )
    assert index_by(hits_df, "rank_no", "doc_id") == {1: "1", 2: "2"}
    assert [
        jobs.log_search_export(spark, input_dir, text="timeout", fuzzy=f).count()
        for f in (False, True)
    ] == [0, 4]
