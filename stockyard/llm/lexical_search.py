"""Batch top-k search with exact BM25 scores.

The index stores the corpus in blocks (`search_blocks`). Within each block, bit-sliced Bloom signatures
(`bloom_slices`) give an upper bound on every document's score. Documents whose bound cannot reach the current top k
are pruned, and the rest are scored exactly. Results therefore match exhaustive scoring, and posting lists are never
shuffled, however frequent a term is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    nullif,
    pmod,
    struct,
    xxhash64,
)

from stockyard.functions.arrays import total
from stockyard.llm import search_blocks
from stockyard.llm.batches import map_batches, map_texts
from stockyard.llm.bloom_slices import BITS_PER_ENTRY
from stockyard.llm.documents import to_utf8_bytes
from stockyard.llm.search_blocks import NULL_ID_SENTINEL, Bm25, TopKRanker
from stockyard.operators.joins import union_by_name
from stockyard.operators.ordering import OrderedGroups, sum_before, get_top_rows
from stockyard.session import create_local_df, materialize, scratch_tables

DOCUMENTS_PER_BLOCK = 1024
TERMS_PER_PASS = 8192

_BLOCK_BYTES = 4 << 20
# Rows are megabytes in size, so the writer must check its size after every row and keep read batches small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_HITS_SCHEMA = "query long, score long, doc_id long"
_MERGE_TASKS = 256


@dataclass(frozen=True)
class SearchIndex:
    """BM25 index. `n_documents` counts documents with at least one term, and `n_terms` counts all term occurrences."""

    blocks: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def read(cls, spark: SparkSession, *folders: str) -> SearchIndex:
        """Load folders written by `write_index` as a single index.

        Blocks store no corpus statistics, so they never go stale. New documents can be indexed incrementally, and
        scores match those of a full rebuild.
        """
        blocks = spark.read.schema(search_blocks.SCHEMA).parquet(*folders)
        return cls(
            blocks,
            *blocks.select(F.sum(F.size("lengths")), F.sum(total(col("lengths"))))
            .fillna(0)
            .first(),
        )

    def search(
        self,
        queries: DataFrame,
        key: str = "item_id",
        size: int = 50,
        scoring: Bm25 = Bm25(),
        terms_per_pass: int = TERMS_PER_PASS,
    ) -> DataFrame:
        """Return the top `size` documents scoring above 0 for each query's `text`, as `key`, `rank`, `doc_id`, `score`.

        Query terms are deduplicated. Rows with the same key, including null, are merged into one query. A query with
        no terms returns no results. Ties are broken by ascending id, nulls last. Other columns are ignored.

        Queries run in passes of about `terms_per_pass` terms, so there is no limit on their number.
        """
        if size < 1:
            raise ValueError("Ask for one document at least.")
        spark = queries.sparkSession
        with scratch_tables(spark) as persist:
            terms = map_texts(
                col("text"),
                lambda texts: map(search_blocks.terms, texts),
                "array<binary>",
            )
            query_terms = queries.select(
                struct(queries[key].alias("key")).alias("name"), terms.alias("terms")
            )
            query_terms = persist(
                query_terms.select("name", explode("terms").alias("term")).distinct()
            )
            postings = persist(
                query_terms.join(
                    self._weights(persist(query_terms.select("term").distinct())),
                    "term",
                )
            )
            # A query's id is the cumulative term count of the preceding queries, which also determines its pass.
            term_counts = OrderedGroups.of(
                postings.groupBy("name").count(), [], ["name"]
            )
            query_ids = persist(
                term_counts.with_running(query=sum_before(col("count"))).rows.drop(
                    "count"
                )
            )
            postings = persist(
                postings.join(query_ids, "name").withColumn(
                    "pass", floor(col("query") / terms_per_pass)
                )
            )
            hits = [
                persist(
                    self._best(
                        postings.filter(col("pass") == pass_id).drop("name").toArrow(),
                        size,
                        scoring,
                    )
                )
                for (pass_id,) in postings.select("pass").distinct().toLocalIterator()
            ]
            keyed_hits = union_by_name(
                create_local_df(spark, [], f"{_HITS_SCHEMA}, rank_no int"), *hits
            ).join(query_ids, "query")
            result = keyed_hits.select(
                "name.key", "rank_no", nullif("doc_id", lit(NULL_ID_SENTINEL)), "score"
            )
            return materialize(
                result.toDF("key", "rank", "doc_id", "score")
            ).withColumnRenamed("key", key)

    def _weights(self, query_terms: DataFrame) -> DataFrame:
        """Return each query term's inverse document frequency, scaled by 1000, keeping only positive weights."""
        block_terms = self.blocks.select(
            inline(arrays_zip(col("vocabulary").alias("term"), "holders"))
        )
        doc_frequencies = (
            block_terms.join(query_terms, "term", "left_semi")
            .groupBy("term")
            .agg(F.sum("holders").alias("holders"))
        )
        idf = floor(1000 * ln((2 * self.n_documents + 2) / (2 * col("holders") + 1)))
        return doc_frequencies.select("term", idf.alias("weight")).filter("weight > 0")

    def _best(self, postings: pa.Table, size: int, scoring: Bm25) -> DataFrame:
        """Compute the top hits per partition, then merge in two stages so no task receives every partition's hits."""
        postings, corpus_stats = postings.sort_by("query"), (
            self.n_documents,
            self.n_terms,
        )

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, ...]]:
            ranker = TopKRanker(postings, size)
            for block in (
                block for batch in batches for block in batch.to_struct_array()
            ):
                ranker.add(
                    block, scoring.damping(block["lengths"].as_py(), *corpus_stats)
                )
            yield ranker.results()

        order = [desc("score"), "doc_id"]
        salt = pmod(xxhash64("doc_id"), lit(_MERGE_TASKS))
        hits = map_batches(
            self.blocks.drop("holders"), rank_partition, _HITS_SCHEMA
        ).withColumn("merger", salt)
        merged = get_top_rows(hits, order, size, ["query", "merger"]).drop(
            "merger", "rank_no"
        )
        return get_top_rows(merged, order, size, ["query"])


def write_index(
    docs: DataFrame,
    folder: str,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    bits_per_entry: float = BITS_PER_ENTRY,
) -> SearchIndex:
    """Index the full text of every document and write the index to a new folder.

    `block_documents` and `bits_per_entry` affect search cost, never the results. Every row is treated as a document,
    including duplicates and rows with a null id. Texts that are null or have no terms never match and are excluded
    from corpus statistics. An empty corpus produces an index that returns no results.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
        doc_ids, texts, n_bytes = [], [], 0
        for doc_id, text in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py())
            n_bytes += len(texts[-1])
            if len(texts) == block_documents or n_bytes >= _BLOCK_BYTES:
                yield from search_blocks.encode(
                    np.array(doc_ids), texts, bits_per_entry
                )
                doc_ids, texts, n_bytes = [], [], 0
        yield from search_blocks.encode(np.array(doc_ids), texts, bits_per_entry)

    rows = docs.select(
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        to_utf8_bytes(col("text")),
    ).toDF("id", "text")
    writer = map_batches(rows, encode_blocks, search_blocks.SCHEMA).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    )
    writer.parquet(folder, compression="zstd")
    return SearchIndex.read(docs.sparkSession, folder)
