import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockyard.llm import jobs, jobs_sql, lexical_search
from stockyard.llm.search_blocks import Bm25, TopKRanker
from stockyard.session import create_local_df
from tests.llm.conftest import LONG_TEXT
from tests.llm.support import make_corpus, generate_random_words, lower_ascii
from tests.support import assert_same_rows, load_rows, collect_rows, run_sql


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


class ReferenceScorer:
    def __init__(self, rows, k1_tenths=20, b_percent=50):
        self.docs = [
            (row["doc_id"], tf)
            for row in rows
            if (tf := Counter(reference_tokenize(row["text"])))
        ]
        self.holders = Counter(term for _, tf in self.docs for term in tf)
        n_terms = sum(tf.total() for _, tf in self.docs)
        n_docs = len(self.docs)
        self.damping = [
            k1_tenths * (100 - b_percent + b_percent * tf.total() * n_docs // n_terms)
            for _, tf in self.docs
        ]

    def weight(self, term):
        return math.floor(
            1000 * math.log((2 * len(self.docs) + 2) / (2 * self.holders[term] + 1))
        )

    def scores(self, query):
        terms = set(reference_tokenize(query))
        return [
            (
                doc_id,
                sum(
                    self.weight(t) * (10**9 * tf[t] // (1000 * tf[t] + length_norm))
                    for t in terms & tf.keys()
                ),
            )
            for (doc_id, tf), length_norm in zip(self.docs, self.damping, strict=True)
        ]

    def best(self, query_id, query, size):
        hits = sorted(
            self.scores(query), key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0)
        )[:size]
        return [
            {"item_id": query_id, "rank": rank, "doc_id": doc_id, "score": score}
            for rank, (doc_id, score) in enumerate(hits, start=1)
            if score > 0
        ]


def test_search_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, jobs_sql.BENCHMARK_SEARCH_RESULTS)
    assert len(expected) == 50 * len(load_rows(data_dir, "benchmark"))
    assert_same_rows(jobs.benchmark_search_results(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("bits_per_entry", "scoring"), [(10, (20, 50)), (0.1, (12, 100))]
)
def test_results_are_exact_with_small_blocks_saturated_signatures_and_multiple_passes(
    spark, tmp_path, bits_per_entry, scoring
):
    rng = random.Random(0)
    vocabulary = [*generate_random_words(300), "A_b", "É", "é,", "7"]
    weights = [1 / rank for rank in range(len(vocabulary), 0, -1)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 900])))
        for _ in range(200)
    ]
    docs = make_corpus(spark, rng.sample(texts + texts[:1] * 100, 300))
    queries = [
        (f"q{i}", text) for i, text in enumerate([*texts[:12], "unheard of", "b.a"])
    ]
    index = lexical_search.write_index(
        docs, f"{tmp_path}/index", block_documents=23, bits_per_entry=bits_per_entry
    )
    queries_df = create_local_df(spark, queries, "item_id string, text string")
    reference = ReferenceScorer(collect_rows(docs), *scoring)
    actual = index.search(
        queries_df, size=7, scoring=Bm25(*scoring), terms_per_pass=300
    )
    assert_same_rows(
        actual, [hit for query in queries for hit in reference.best(*query, size=7)]
    )


def test_score_upper_bounds_hold_and_prune_most_documents(spark, data_dir, tmp_path):
    index = lexical_search.write_index(
        jobs.read_table(spark, data_dir, "documents"), f"{tmp_path}/index"
    )
    reference = ReferenceScorer(load_rows(data_dir, "documents"))
    queries = load_rows(data_dir, "benchmark")
    postings = [
        {"query": query_index, "term": term.encode(), "weight": reference.weight(term)}
        for query_index, query in enumerate(queries)
        for term in set(reference_tokenize(query["text"]))
    ]
    ranker = TopKRanker(pa.Table.from_pylist(postings), 10)
    scores = [dict(reference.scores(q["text"])) for q in queries]
    for block in index.blocks.toArrow().to_struct_array():
        length_norms = Bm25().damping(
            block["lengths"].as_py(), index.n_documents, index.n_terms
        )
        exact_scores = np.array(
            [
                [query_scores[doc_id] for doc_id in block["doc_ids"].as_py()]
                for query_scores in scores
            ]
        )
        assert (ranker.upper_bounds(block, length_norms) >= exact_scores).all()
        ranker.add(block, length_norms)
    assert (
        10 * len(queries) <= ranker.rescored < 0.05 * len(queries) * index.n_documents
    )


def test_handles_edge_case_documents_and_queries(spark, odd_docs, tmp_path):
    rows = [
        (1, None),
        (2, "?!"),
        (3, "said"),
        (3, "TEXT said"),
        (None, "an id twice"),
        (4, LONG_TEXT),
    ]
    queries = create_local_df(spark, rows, "item_id int, text string").selectExpr(
        "*", "0 AS name", "0 AS term", "0 AS rank"
    )
    reference = ReferenceScorer(collect_rows(odd_docs))
    queries_by_id = dict(rows)
    lexical_search.write_index(odd_docs, f"{tmp_path}/index")
    index = lexical_search.SearchIndex.read(spark, f"{tmp_path}/index")
    assert_same_rows(
        index.search(queries),
        [
            hit
            for query in queries_by_id.items()
            for hit in reference.best(*query, size=50)
        ],
    )
    assert collect_rows(index.search(queries.limit(0))) == []
    assert (
        collect_rows(
            lexical_search.write_index(odd_docs.limit(0), f"{tmp_path}/empty").search(
                queries
            )
        )
        == []
    )


def test_sharded_index_matches_full_corpus_ranking(spark, tiny_data_dir, tmp_path):
    docs, queries = (
        jobs.read_table(spark, tiny_data_dir, name)
        for name in ("documents", "benchmark")
    )
    shards = {
        f"{tmp_path}/old": "doc_id < 170",
        f"{tmp_path}/new": "doc_id >= 170",
        f"{tmp_path}/none": "false",
    }
    for path, condition in shards.items():
        lexical_search.write_index(docs.filter(condition), path)
    actual = lexical_search.SearchIndex.read(spark, *shards).search(queries)
    assert_same_rows(actual, run_sql(tiny_data_dir, jobs_sql.BENCHMARK_SEARCH_RESULTS))
