"""Document schema, word tokenization and key helpers shared by all corpus operators.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Both are nullable and ids need not be
unique. Any additional columns are allowed, because operators keep intermediate columns in separate DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    min_by,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_MAX_DOC_ID = 2**63 - 1
_MAX_CLASSES = 1000


def words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to binary (empty for null) so that invalid UTF-8 cannot fail the tasks that receive it."""
    return coalesce(text.cast("binary"), lit(b""))


def document_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a key from `doc_id` and a hash of `text` and `extra_cols`. Keys sort by id, nulls last."""
    doc_id = coalesce(docs["doc_id"].cast("long"), lit(_MAX_DOC_ID))
    content_hash = xxhash64(*[docs[name] for name in ("text", *extra_cols)])
    # Cast to nullable fields to match the schema of a stored key, so joins on the key can reuse an existing shuffle.
    return struct(doc_id, content_hash).cast("struct<id: long, content: long>")


def deduplicate_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one `row` (a struct of all columns) per `key`, keeping the one whose non-text JSON sorts first."""
    keyed = docs.select(
        document_key(docs, *extra_cols).alias("key"), struct("*").alias("row")
    )
    keyed = keyed.withColumn("others", to_json(col("row").dropFields("text")))
    return keyed.groupBy("key").agg(min_by("row", "others").alias("row"))


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` labelled rows by a hash of `doc_id`, with a roughly equal quota per class."""
    labelled = df.filter(col(label_col).isNotNull())
    class_counts = labelled.groupBy(label_col).count().take(_MAX_CLASSES + 1)
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {_MAX_CLASSES} values, too many for a class label."
        )
    if not class_counts:
        return labelled
    class_size = create_map(*[lit(value) for row in class_counts for value in row])[
        col(label_col)
    ]
    rank_in_class = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53 * class_size
    return (
        labelled.filter(rank_in_class < max_rows / len(class_counts))
        .orderBy(rank_in_class, *df.columns)
        .limit(max_rows)
    )
