"""Job entry points for the corpus operators. Each takes a session and an input directory and processes a full table."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    flatten,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from stockyard.llm import (
    decontamination,
    language_id,
    lexical_search,
    line_dedup,
    merkle,
    minhash,
    mixing,
    pii,
    quality,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from stockyard.session import new_temp_path

# The pages table has no capture timestamp, so use a fixed one.
CAPTURED_AT = datetime(2024, 1, 31, tzinfo=UTC)
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the holdout set: a third of the documents, whose labels are excluded from training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    return toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def build_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with source weights 5, 2, 1, 5, ... in name order, a 150% word budget and at most two epochs."""
    return mixing.plan_mix(
        docs,
        lambda sources: islice(cycle(SOURCE_WEIGHTS), len(sources)),
        budget=1.5,
        max_epochs=2,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document with a model fit on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.filter(~is_held_out()))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def web_archive_records(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive with payload deduplication, then read the records back."""
    archive = archive or new_temp_path(spark, "archive")
    warc.write_archive(
        read_table(spark, data_dir, "pages"), archive, CAPTURED_AT, min_revisit_bytes=0
    )
    records = warc.read_records(spark, archive)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words sampled from each document."""
    usage = build_standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length and report how much of the corpus each length retains as a context limit."""
    return token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), token_counts.Tokenizer(vocabulary)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus from each document."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the spans from the base recognizers."""
    detected = pii.detect_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_spans = F.filter("pii_spans", lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detected.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(pii.format_spans(base_spans), 256).alias("base_sha256"),
        pii.format_spans(col("pii_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model fit on the labels of the training split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.with_toxicity(
        docs, fit_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents with a quality score of at least 0.5 as kept, unless they are very short or highly repetitive."""
    scored, _ = quality.score_quality(read_table(spark, data_dir, "documents"))
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and flag documents with at least 5% overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity on three-word shingles, and mark the first in each group as kept."""
    config = minhash.MinHashConfig(shingle_words=3, min_similarity=0.85)
    groups = minhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_search_results(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Index all documents and return the top 50 matches for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.write_index(
        docs, index or new_temp_path(spark, "index")
    ).search(benchmark, size=50)


def write_and_verify_manifest(
    docs: DataFrame, manifest: str | None = None
) -> DataFrame:
    """Write a Merkle manifest, then verify each document's inclusion proof using `received_text` in place of `text`."""
    tree = merkle.write_manifest(
        docs, manifest or new_temp_path(docs.sparkSession, "manifest")
    )
    received_digest = merkle.leaf_digest(
        [
            "received_text" if name == "text" else name
            for name in merkle.DEFAULT_LEAF_FIELDS
        ]
    )
    digests = docs.select(
        merkle.leaf_digest().alias("leaf"), received_digest.alias("received")
    ).distinct()
    proof = col("proof")
    root = lit(tree.root).cast("string")
    proof_results = tree.with_proofs(tree.leaves.join(digests, "leaf")).select(
        *("doc_id", "leaf", "subroot", root.alias("root")),
        merkle.combine_digests(flatten(proof.siblings)).alias("proof_sha256"),
        merkle.folded_root(col("received"), proof).alias("folded_root"),
    )
    return proof_results.withColumn("verified", col("folded_root") == root)
