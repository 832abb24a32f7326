"""Read and write web archives as seekable Zstandard bundles, indexed by record id.

    ARCHIVE/bundles/NAME.warc.zst    records, grouped into independent frames, and the frames' seek table
    ARCHIVE/index/                   Parquet: record_id, bundle, frame, offset within the frame, length

Tasks write bundles directly, using new file names on each attempt, and Spark commits the index rows of only one
attempt per task. The index is therefore the source of truth; orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    nullif,
    sha2,
    shiftright,
    split_part,
    struct,
    when,
)

from stockyard.llm import warc_records
from stockyard.llm.batches import map_batches
from stockyard.llm.documents import to_utf8_bytes
from stockyard.llm.seekable_zstd import FrameReader, FrameWriter
from stockyard.operators.ordering import with_row_number
from stockyard.session import materialize

_INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"
_RECORDS_SCHEMA = """
    record_id string, record_type string, url string, refers_to_record string, payload_bytes long,
    payload_digest string, payload binary"""


def write_archive(
    pages: DataFrame,
    archive_path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory, given as an absolute path or URI.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a response
    and the others as revisit records. Null ids sort first, and a hash of the URL breaks ties. Null html becomes an
    empty payload, a missing URL becomes about:blank, and spaces and control characters in URLs are percent-encoded.
    Duplicate rows get unique record ids and are deduplicated like any other page. Empty input produces an empty
    archive. A record never spans two frames.
    """
    payload = to_utf8_bytes(col("html"))
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    version_hash = md5(concat_ws(" ", "url", "digest"))
    record_id = concat_ws(
        ":",
        lit("urn:page"),
        coalesce(col("page_id").cast("string"), lit("")),
        version_hash,
    )
    captures = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", record_id)
    is_dedup_eligible = (F.length("payload") >= min_revisit_bytes).alias(
        "may_be_revisited"
    )
    response_id = F.max(
        when(col("may_be_revisited"), struct("page_id", "record_id"))
    ).record_id
    duplicate_payloads = materialize(
        captures.groupBy("digest", "page_id", "record_id", is_dedup_eligible)
        .count()
        .groupBy("digest")
        .agg(
            response_id.alias("response"),
            F.sum("count").alias("copies"),
            F.max("count").alias("repeats"),
        )
        .filter(col("copies") > 1)
    )
    if not duplicate_payloads.filter(col("repeats") > 1).isEmpty():
        captures = _disambiguate_record_ids(captures)
    refers_to = nullif("response", "record_id").alias("refers_to")
    records = captures.join(duplicate_payloads, "digest", "left").select(
        "record_id", "url", "payload", refers_to
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows = (row for batch in batches for row in batch.to_pylist())
        frames = _pack_frames(
            (
                (row["record_id"], warc_records.serialize(date=date, **row))
                for row in rows
            ),
            frame_bytes,
        )
        return _write_bundles(frames, archive_path, bundle_bytes)

    map_batches(records, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{archive_path}/index"
    )


def read_index(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_path}/index")


def read_records(
    spark: SparkSession, archive_path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those in the `record_id` column of `record_ids`, skipping unneeded frames.

    For a revisit record, `payload` is null, `refers_to` is the page id of the referenced response, and
    `payload_bytes` and `payload_digest` still describe the full payload.
    """
    index = read_index(spark, archive_path)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    frames = index.groupBy("bundle", "frame").agg(
        collect_list(array("offset", "length")).alias("places")
    )
    # Set the partition count explicitly: Spark would size partitions by the small index rows, not the frame data.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frames = frames.repartition(
        num_partitions, "bundle", shiftright("frame", 4)
    ).sortWithinPartitions("bundle", "frame")
    records = map_batches(
        frames, lambda batches: _read_frames(batches, archive_path), _RECORDS_SCHEMA
    )
    return records.select(
        _parse_page_id("record_id").alias("page_id"),
        _parse_page_id("refers_to_record").alias("refers_to"),
        "*",
    )


def read_pages(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived `page_id`, `url` and `html`, resolving each revisit to the payload of its response."""
    records = read_records(spark, archive_path)
    revisits = records.filter(col("record_type") == "revisit")
    revisits = materialize(
        revisits.select("page_id", "url", col("refers_to_record").alias("record_id"))
    )
    referenced_responses = read_records(
        spark, archive_path, revisits.select("record_id").distinct()
    )
    resolved = revisits.join(
        materialize(referenced_responses.select("record_id", "payload").distinct()),
        "record_id",
    )
    columns = ("page_id", "url", col("payload").cast("string").alias("html"))
    return (
        records.filter(col("record_type") == "response")
        .select(*columns)
        .union(resolved.select(*columns))
    )


def _disambiguate_record_ids(captures: DataFrame) -> DataFrame:
    """Make the record ids of duplicate rows unique by appending ':2', ':3', etc. to all but the first."""
    numbered = with_row_number(
        captures.withColumn("row", monotonically_increasing_id()),
        ["record_id"],
        ["row"],
        "copy",
    )
    return numbered.withColumn(
        "record_id", concat_ws(":", "record_id", nullif("copy", lit(1)).cast("string"))
    )


def _parse_page_id(record_id_col: str) -> Column:
    return split_part(record_id_col, lit(":"), lit(3)).try_cast("long")


def _pack_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[tuple[bytearray, list[tuple]]]:
    """Yield each frame's content along with the id, offset and length of its records."""
    content, index_entries = bytearray(), []
    for record_id, record in records:
        index_entries.append((record_id, len(content), len(record)))
        content += record
        if len(content) >= frame_bytes:
            yield content, index_entries
            content, index_entries = bytearray(), []
    if index_entries:
        yield content, index_entries


def _write_bundles(
    frames: Iterator[tuple], archive_path: str, bundle_bytes: int
) -> Iterator[Iterable]:
    file_system, bundle_dir = _resolve_bundle_dir(archive_path)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        file_system.create_dir(bundle_dir)
        with file_system.open_output_stream(
            f"{bundle_dir}/{bundle}", compression=None
        ) as file:
            writer = FrameWriter(file)
            for content, index_entries in chain([first_frame], frames):
                record_ids, offsets, lengths = zip(*index_entries, strict=True)
                yield record_ids, [bundle] * len(index_entries), [
                    writer.add(content)
                ] * len(index_entries), offsets, lengths
                if file.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    batches: Iterator[pa.RecordBatch], archive_path: str
) -> Iterator[Iterable]:
    file_system, bundle_dir = _resolve_bundle_dir(archive_path)
    for bundle, frames in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bundle")
    ):
        with file_system.open_input_file(f"{bundle_dir}/{bundle}") as file:
            reader = FrameReader(file)
            for frame in frames:
                content = reader.read(frame["frame"])
                records = [
                    warc_records.parse(content[offset : offset + length])
                    for offset, length in frame["places"]
                ]
                yield zip(*records, strict=True)


def _resolve_bundle_dir(archive_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and bundle directory, mapping Hadoop's s3a scheme to Arrow's s3."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{archive_path}/bundles"))
