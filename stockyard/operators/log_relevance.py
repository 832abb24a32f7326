"""Rank log documents by the relevance of their best-matching field, with fuzzy matching.

Each field is scored with BM25 using per-field statistics from the whole table. Query terms are compared once with
the table's distinct tokens, not with every occurrence. Fuzzy matches are down-weighted and share the IDF of the
term's most frequent variant, so a rare misspelling cannot outrank an exact match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    avg,
    col,
    count,
    explode,
    least,
    lit,
    log1p,
    posexplode,
    try_divide,
)

from stockyard.functions import text as words
from stockyard.operators.listing import parse_sort_order
from stockyard.operators.log_search import FUZZY_FIELDS, NEWEST_FIRST
from stockyard.operators.ordering import get_top_rows
from stockyard.session import materialize

BM25_K1 = 1.2
BM25_B = 0.75

_DOCUMENT_KEY = ("index_name", "doc_id")
# Real tokens are never empty, so this sentinel lets the same aggregation count the documents with tokens in each field.
_WILDCARD_TOKEN = ""


def search(
    documents: DataFrame,
    text: str,
    fields: Sequence[str] = FUZZY_FIELDS,
    filter_condition: Column | str = "true",
    size: int = 100,
) -> DataFrame:
    """Return the top `size` matches with their `rank_no`, `score` and `total_hits`.

    `filter_condition` restricts the matches but not the corpus statistics, so it does not affect scores. Matches whose
    scores are equal to six decimal places are sorted newest first.
    """
    hits = materialize(
        scores(
            documents.filter(filter_condition),
            compute_term_weights(documents, text, fields),
            text,
            fields,
        )
    )
    page = get_top_rows(
        hits,
        [
            F.round("score", 6).desc(),
            *parse_sort_order([*NEWEST_FIRST, *_DOCUMENT_KEY]),
        ],
        size,
    )
    results = page.drop("logged_at").join(documents, [*_DOCUMENT_KEY])
    return (
        results.withColumn("total_hits", hits.select(count("*")).scalar())
        .orderBy("rank_no")
        .limit(size)
    )


def compute_term_weights(
    documents: DataFrame, text: str, fields: Sequence[str]
) -> DataFrame:
    """Return a `weight` per `field` and `token` that fuzzy-matches a query term, with the field's `mean_length`."""
    exploded_token = explode(
        array_append(array_distinct("tokens"), _WILDCARD_TOKEN)
    ).alias("token")
    vocabulary = (
        _tokenize_fields(documents, fields)
        .select("field", "length", exploded_token)
        .filter((col("token") == _WILDCARD_TOKEN) | _is_within_length_tolerance(text))
        .groupBy("field", "token")
        .agg(count("*").alias("holders"), avg("length").alias("mean_length"))
    )
    token, similarities = col("token"), []
    for term in words.tokens(text):
        min_length = least(F.length(token), lit(len(term)))
        similarities.append(
            1 - try_divide(words.fuzzy_edit_distance(token, term), min_length)
        )
    candidates = vocabulary.withColumn(
        "likeness", array(*similarities).cast("array<double>")
    )
    matched_tokens = materialize(
        candidates.filter(
            (token == _WILDCARD_TOKEN) | array_max("likeness").isNotNull()
        )
    )

    field_stats = matched_tokens.filter(token == _WILDCARD_TOKEN).selectExpr(
        "field", "holders AS documents", "mean_length"
    )
    variants = matched_tokens.select(
        "field", "token", "holders", posexplode("likeness").alias("word", "likeness")
    )
    max_doc_freq = F.max("holders").over(Window.partitionBy("field", "word"))
    idf = log1p((col("documents") - max_doc_freq + 0.5) / (max_doc_freq + 0.5))
    weighted = (
        variants.dropna()
        .join(field_stats, "field")
        .withColumn("weight", idf * col("likeness"))
    )
    return materialize(
        weighted.groupBy("field", "token", "mean_length").agg(
            F.sum("weight").alias("weight")
        )
    )


def scores(
    documents: DataFrame, weights: DataFrame, text: str, fields: Sequence[str]
) -> DataFrame:
    """Return the key, `logged_at` and best-field BM25 `score` of each matching document.

    Only occurrences of weighted tokens are shuffled, and only once.
    """
    doc_columns = (*_DOCUMENT_KEY, "logged_at")
    occurrences = (
        _tokenize_fields(documents, fields, *doc_columns)
        .withColumn("token", explode("tokens"))
        .drop("tokens")
    )
    weighted = (
        occurrences.filter(_is_within_length_tolerance(text))
        .join(weights, ["field", "token"])
        .repartition(*_DOCUMENT_KEY)
    )
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / col("mean_length"))
    term_score = col("weight") * col("count") / (col("count") + length_norm)
    term_frequencies = weighted.groupBy(*weighted.columns).count()
    field_scores = term_frequencies.groupBy(*doc_columns, "field").agg(
        F.sum(term_score).alias("score")
    )
    return field_scores.groupBy(*doc_columns).agg(F.max("score").alias("score"))


def _tokenize_fields(
    documents: DataFrame, fields: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Return one row per document and non-empty field, with its `tokens` and the token count as `length`."""
    token_arrays = array(*[words.tokenize(col(name).cast("string")) for name in fields])
    tokenized = documents.select(
        *passthrough_columns, posexplode(token_arrays).alias("field", "tokens")
    )
    return tokenized.withColumn("length", F.size("tokens")).filter("length > 0")


def _is_within_length_tolerance(text: str) -> Column:
    tolerances = [(len(term), words.allowed_edits(term)) for term in words.tokens(text)]
    return words.any_of(
        F.length("token").between(length - max_edits, length + max_edits)
        for length, max_edits in tolerances
    )
