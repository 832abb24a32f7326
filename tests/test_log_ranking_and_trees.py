import math
import re
from collections import Counter
from functools import cache

import pytest

from stockyard.operators import aggregation_tree
from stockyard.plans import logs
from tests.builders import make_document
from tests.support import (
    assert_same_rows,
    index_by,
    load_rows,
    collect_rows,
    when,
    write_tables,
)


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    transposition_costs = (
        [1 + edits(a[2:], b[2:])] if len(a) > 1 and a[1::-1] == b[:2] else []
    )
    return min(
        1 + edits(a[1:], b),
        1 + edits(a, b[1:]),
        (a[0] != b[0]) + edits(a[1:], b[1:]),
        *transposition_costs,
    )


def reference_scores(documents, query_terms, fields):
    best_scores = {}
    for field in fields:
        term_freqs = {
            i: Counter(re.findall(r"\w+", (row[field] or "").lower()))
            for i, row in enumerate(documents)
        }
        term_freqs = {i: tf for i, tf in term_freqs.items() if tf}
        doc_freqs, weights = (
            Counter(token for tf in term_freqs.values() for token in tf),
            Counter(),
        )
        for term in query_terms:
            max_edits = 0 if len(term) <= 2 else 1 if len(term) <= 5 else 2
            matches = [
                token
                for token in doc_freqs
                if abs(len(token) - len(term)) <= max_edits
                and edits(term, token) <= max_edits
            ]
            for token in matches:
                max_doc_freq = max(map(doc_freqs.get, matches))
                similarity = 1 - edits(term, token) / min(len(term), len(token))
                weights[token] += (
                    math.log(
                        1
                        + (len(term_freqs) - max_doc_freq + 0.5) / (max_doc_freq + 0.5)
                    )
                    * similarity
                )
        total_tokens = sum(tf.total() for tf in term_freqs.values())
        for i, tf in term_freqs.items():
            length_norm = 1.2 * (
                0.25 + 0.75 * tf.total() * len(term_freqs) / total_tokens
            )
            if score := sum(
                weight * tf[token] / (tf[token] + length_norm)
                for token, weight in weights.items()
            ):
                best_scores[i] = max(best_scores.get(i, 0), score)
    return [documents[i] | {"score": score} for i, score in best_scores.items()]


def reference_page(hits, size):
    hits.sort(key=lambda hit: (hit["index_name"], hit["doc_id"]))
    hits.sort(key=lambda hit: (round(hit["score"], 6), hit["logged_at"]), reverse=True)
    output_columns = ("index_name", "doc_id", "logged_at", "level", "message", "score")
    return [
        {
            "rank_no": rank_no,
            **{name: hit[name] for name in output_columns},
            "total_hits": len(hits),
        }
        for rank_no, hit in enumerate(hits[:size], start=1)
    ]


def test_ranking_matches_reference_bm25_scorer(spark, data_dir):
    fields = ("message", "description", "title", "logger")
    hits = reference_scores(
        load_rows(data_dir, "log_documents"), ["conveyor", "timeout", "refused"], fields
    )
    assert len(hits) > 100
    assert_same_rows(
        logs.log_relevance_search(spark, data_dir), reference_page(hits, 1000)
    )


def test_filter_preserves_scores_and_rare_misspelling_ranks_last(spark, tmp_path):
    texts = [
        "jam",
        "JAM",
        "jam",
        "jma",
        "am",
        "jams jam jam",
        "am jam",
        "an",
        None,
        "…",
        "calm",
    ]
    rows = [
        make_document(i, title=text, message="jam", level="error" if i else "info")
        for i, text in enumerate(texts)
    ]
    input_dir = write_tables(tmp_path, log_documents=rows)
    hits = [
        hit
        for hit in reference_scores(rows, ["jam", "am"], ["title"])
        if hit["level"] == "error"
    ]
    options = {
        "text": "Jam, am jam",
        "fields": ["title"],
        "filters": {"level": "error"},
        "size": 7,
    }
    actual = collect_rows(logs.log_relevance_search(spark, input_dir, **options))
    assert_same_rows(actual, reference_page(hits, 7))
    assert [row["doc_id"] for row in actual][-1] == "3"
    assert collect_rows(logs.log_relevance_search(spark, input_dir, text="?")) == []


def test_aggregation_tree_matches_separate_queries_and_scans_once(
    spark, tiny_data_dir, monkeypatch
):
    tags = {"kind": "terms", "field": "tags", "size": 2}
    quarter = {"kind": "date_histogram", "field": "logged_at", "interval": "quarter"}
    times = {"kind": "terms", "field": "processing_time_ms", "size": 3}
    tree = {
        "tags": {
            **tags,
            "children": {
                "quarter": {**quarter, "children": {"tags": tags}},
                "times": times,
            },
        }
    }
    materialized_dfs = []
    materialize = aggregation_tree.materialize
    monkeypatch.setattr(
        aggregation_tree,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result = logs.log_aggregation_tree(spark, tiny_data_dir, tree=tree)
    assert [
        df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        for df in materialized_dfs
    ] == [1]
    assert not any("log_documents" in file for file in result.inputFiles())

    buckets = collect_rows(result)
    branches = {
        "tags": [tags],
        "tags/quarter/tags": [tags, quarter, tags],
        "tags/times": [tags, times],
    }
    for node, branch in branches.items():
        levels = [
            {**level, "name": f"key_{depth}"} for depth, level in enumerate(branch)
        ]
        levels[-1]["count_as"] = "doc_count"
        expected = []
        for row in collect_rows(
            logs.log_nested_aggregation(spark, tiny_data_dir, levels=levels)
        ):
            *parent_keys, key = [str(row.pop(level["name"])) for level in levels]
            expected.append(
                {
                    "node": node,
                    "parent_key": "/".join(parent_keys),
                    "bucket_key": key,
                    **row,
                }
            )
        assert expected
        assert_same_rows([row for row in buckets if row["node"] == node], expected)


def test_tree_keeps_empty_range_buckets_and_supports_per_node_statistics(
    spark, tmp_path
):
    rows = [
        make_document(1, processing_time_ms=5),
        make_document(2, logged_at=when(hours=2)),
        make_document(3, processing_time_ms=9),
    ]
    range_node = {
        "kind": "range",
        "field": "processing_time_ms",
        "ranges": [[None, 9], [5, None]],
    }
    range_node["statistics"] = {"total": ["sum", "processing_time_ms"]}
    tree = {
        "hour": {
            "kind": "date_histogram",
            "field": "logged_at",
            "children": {"speed": range_node},
        }
    }
    result = logs.log_aggregation_tree(
        spark, write_tables(tmp_path, log_documents=rows), tree=tree, statistics={}
    )
    actual = index_by(
        result.selectExpr("parent_key || '|' || bucket_key AS key", "*"),
        "key",
        "doc_count",
        "total",
    )
    hour_10, hour_11, hour_12 = (f"2024-01-15 {hour}:00:00" for hour in (10, 11, 12))
    empty_buckets = {
        f"{hour}|{label}": (0, None)
        for hour in (hour_11, hour_12)
        for label in ("*-9", "5-*")
    }
    hourly_buckets = {
        f"|{hour_10}": (2, None),
        f"|{hour_11}": (0, None),
        f"|{hour_12}": (1, None),
    }
    assert actual == {
        **hourly_buckets,
        f"{hour_10}|*-9": (1, 5),
        f"{hour_10}|5-*": (2, 14),
        **empty_buckets,
    }


def test_rejects_conflicting_statistic_definitions(spark, tiny_data_dir):
    level = {"kind": "terms", "field": "level"}
    tree = {
        "usual": level,
        "other": {**level, "statistics": {"avg_time_ms": ["max", "logged_at"]}},
    }
    with pytest.raises(ValueError, match="two meanings"):
        logs.log_aggregation_tree(spark, tiny_data_dir, tree=tree)
