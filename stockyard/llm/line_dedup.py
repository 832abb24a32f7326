"""Exact and near-duplicate line removal across a corpus.

Lines are normalised before comparison: lowercased, with punctuation removed and whitespace collapsed. Each distinct
line gets a SimHash (`line_fingerprints`). Lines that share a blocking key (`pigeonhole`) are candidate pairs, and they
match if their edit similarity is high enough (`edit_distance`). Only the first occurrence in each connected component
is kept.

Whether two lines match depends only on those two lines, never on corpus or bucket size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched, combinations, product
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from stockyard.functions.evaluation import bind
from stockyard.llm import line_fingerprints, pigeonhole, union_find
from stockyard.llm.batches import map_texts
from stockyard.llm.documents import document_key, deduplicate_by_key
from stockyard.llm.edit_distance import with_anchored_distance, within_edit_distance
from stockyard.llm.line_fingerprints import SIMHASH_BITS, REGIONS, SAMPLES_PER_REGION
from stockyard.llm.sieve import prefilter_by_key
from stockyard.operators.components import relabel_nodes
from stockyard.operators.joins import salted_join, union_by_name
from stockyard.operators.ordering import get_top_rows
from stockyard.session import (
    Materializer,
    materialize,
    scratch_tables,
    estimate_num_tasks,
)

_SEPARATOR = r"[\p{P}\p{Z}\p{Cc}]"
# Most words are already separated by a single space, so skip spaces and ASCII letters with one table lookup each.
_OTHER_GAP = f"[[^{ascii_lowercase} ]&&{_SEPARATOR}]{_SEPARATOR}*+"
# This many copies of the fingerprints use about as much disk space as the lines themselves.
_ROUTES_AT_ONCE = 4
_FIRST_TRIES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for near-duplicate lines.

    Two distinct lines match if they are a candidate pair and 1 - edit distance / longer length is at least
    `min_edit_similarity`.

    Each half of a SimHash has sixteen blocks, and any `key_blocks` of them form a blocking key. Lines are candidates
    if they share a key and their Hamming distance is at most `max_bit_distance`. By the pigeonhole principle, lines
    within `certain_bits` always qualify, and more distant ones usually do. Lines are also candidates if they share a
    MinHash sample in every region and `min_equal_samples` in total. `key_blocks=0` with `max_bit_distance=256` runs a
    tiled all-pairs comparison.

    Lines longer than `exact_chars` are aligned piecewise, which can overestimate their distance. Set it to None to
    always use the exact distance.
    """

    min_edit_similarity: float = 0.8
    key_blocks: int = 3
    max_bit_distance: int = 64
    min_equal_samples: int = 5
    exact_chars: int | None = 8192

    @property
    def certain_bits(self) -> int:
        return min(
            2 * (SIMHASH_BITS // 16 - self.key_blocks) + 1, self.max_bit_distance
        )

    def simhash_keys(self) -> pigeonhole.BlockingKeys:
        keys = {
            key
            for half in batched(range(SIMHASH_BITS // 8), SIMHASH_BITS // 16)
            for key in combinations(half, self.key_blocks)
        }
        return pigeonhole.BlockingKeys(
            "simhash", "u1", [*keys], self.max_bit_distance, counts_bits=True
        )

    def sample_keys(self) -> pigeonhole.BlockingKeys:
        """Return blocking keys that span the whole line, so lines sharing only a prefix or a passage do not collide."""
        samples = range(REGIONS * SAMPLES_PER_REGION)
        keys = product(*batched(samples, SAMPLES_PER_REGION))
        return pigeonhole.BlockingKeys(
            "samples",
            "<u2",
            [*keys],
            len(samples) - self.min_equal_samples,
            counts_bits=False,
        )

    def allowed_edits(self, length: Column, other_length: Column) -> Column:
        return floor(
            greatest(length, other_length) * (1 - self.min_edit_similarity) + 1e-9
        )


def normalise(line: Column) -> Column:
    def collapse_spaces(text: Column) -> Column:
        return when(text.contains("  "), regexp_replace(text, "  ++", " ")).otherwise(
            text
        )

    return trim(bind(regexp_replace(lower(line), _OTHER_GAP, " "), collapse_spaces))


def remove_repeated_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    drop_emptied: bool = False,
    count_as: str | None = "n_lines_removed",
) -> DataFrame:
    """Remove duplicate lines from each document and store the number removed in the `count_as` column.

    Occurrences are ordered by `doc_id` (nulls last), then by text hash and line number. Lines containing only
    whitespace and punctuation are always kept, so null and empty texts are unchanged. Rows with the same id and text
    are deduplicated. With `drop_emptied`, documents that had lines with words and lost all of them are dropped. Lines
    are never truncated. An existing `count_as` column is replaced, and other columns are unchanged. An empty corpus
    returns no rows.
    """
    rows = deduplicate_by_key(docs).join(
        repeated_lines(docs, similarity), "key", "left"
    )
    if drop_emptied:
        rows = rows.filter(~col("is_emptied").eqNullSafe(True))

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "line_numbers"
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    text = col("row.text")
    is_changed = col("line_numbers").isNotNull()
    row = col("row").withField(
        "text",
        when(is_changed, bind(split(text, "\n"), concat_remaining_lines)).otherwise(
            text
        ),
    )
    if count_as:
        row = row.withField(
            count_as, when(is_changed, size("line_numbers")).otherwise(0)
        )
    return rows.select(row.alias("row")).select("row.*")


def repeated_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = pigeonhole.TILE_ROWS,
) -> DataFrame:
    """Return, per affected document `key`, the zero-based `line_numbers` to remove and an `is_emptied` flag."""
    with scratch_tables(docs.sparkSession) as persist:
        occurrences = persist(_explode_lines(docs))
        lines = occurrences.select("line", "content")
        n_partitions = estimate_num_tasks(docs.sparkSession, occurrences.count())

        def repartition_and_persist(df: DataFrame) -> DataFrame:
            return persist(df.repartition(n_partitions))

        components = _find_components(
            lines,
            persist(_compute_fingerprints(lines)),
            similarity,
            tile_rows,
            repartition_and_persist,
        )
        positions = repartition_and_persist(
            _get_duplicate_positions(occurrences, components, repartition_and_persist)
        )
        first_positions = repartition_and_persist(
            positions.groupBy("group").agg(F.min("place").alias("first"))
        )
        duplicates = salted_join(
            positions, first_positions, "group", spread_by="place"
        ).filter("place != first")
        line_numbers = collect_set("place.line_no")
        return materialize(
            duplicates.groupBy(col("place.key").alias("key")).agg(
                line_numbers.alias("line_numbers"),
                (size(line_numbers) == F.max("n_lines")).alias("is_emptied"),
            )
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line that contains words. `line` is a 64-bit hash identifying the normalised `content`."""
    lines = docs.select(
        document_key(docs).alias("key"),
        transform(split("text", "\n"), normalise).alias("lines"),
    )
    lines = lines.withColumn("n_lines", size(array_remove("lines", "")))
    lines = lines.select(
        "key", "n_lines", posexplode_outer("lines").alias("line_no", "content")
    )
    return lines.filter(col("content") != "").withColumn("line", xxhash64("content"))


def _get_duplicate_positions(
    occurrences: DataFrame, components: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the position (`place`) and `group` of each line with an exact or near duplicate. Most have neither."""
    exact_duplicates = (
        occurrences.groupBy("line").count().filter("count > 1").select("line")
    )
    groups = keep(
        _assign_groups(
            exact_duplicates.union(components.select("node")).distinct(), components
        )
    )
    positions = occurrences.select(
        "line", struct("key", "line_no").alias("place"), "n_lines"
    )
    return salted_join(
        prefilter_by_key(positions, groups, "line"), groups, "line", spread_by="place"
    ).drop("line")


def _assign_groups(lines: DataFrame, components: DataFrame) -> DataFrame:
    return relabel_nodes(lines.withColumn("group", col("line")), "group", components)


def _compute_fingerprints(lines: DataFrame) -> DataFrame:
    fingerprints = map_texts(
        col("content"), line_fingerprints.fingerprints, line_fingerprints.SCHEMA
    ).alias("prints")
    fingerprinted = lines.select(
        "line", F.length("content").alias("length"), fingerprints
    )
    return fingerprinted.select("line", "length", "prints.*").distinct()


def _find_components(
    lines: DataFrame,
    fingerprints: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
    keep: Materializer,
) -> DataFrame:
    """Return the connected components of the graph of matching lines.

    Only enough candidate pairs to connect the components are verified: first those from a few routes, which finds most
    clusters, then those between clusters. A skipped pair can only matter if the pairs checked in its place failed
    verification, so only groups with such a failure are searched again exhaustively.
    """
    fingerprints = fingerprints.withColumn("group", col("line"))
    n_lines = fingerprints.count()
    blocking_keys = (similarity.simhash_keys(), similarity.sample_keys())
    routes = [
        *enumerate(
            route for keys in blocking_keys for route in keys.routes(n_lines, tile_rows)
        )
    ]
    skewed_buckets = keep(
        pigeonhole.find_skewed_buckets(fingerprints, routes, tile_rows)
    )

    def find_candidates(
        df: DataFrame,
        selected_routes: list,
        spanning: bool,
        batch_size: int = _ROUTES_AT_ONCE,
    ) -> DataFrame:
        options = (skewed_buckets, similarity.min_edit_similarity, spanning)
        candidates = [
            keep(pigeonhole.find_near_pairs(df, batch, *options))
            for batch in batched(selected_routes, batch_size)
        ]
        return keep(union_by_name(*candidates).distinct())

    edges = []

    def update_components(pairs: DataFrame) -> DataFrame:
        edges.append(_confirmed(pairs, lines, similarity, keep))
        return union_find.find_connected_components(union_by_name(*edges))

    first_pass = find_candidates(fingerprints, routes[:_ROUTES_AT_ONCE], spanning=True)
    second_pass = find_candidates(
        keep(_assign_groups(fingerprints, update_components(first_pass))),
        routes[_ROUTES_AT_ONCE:],
        spanning=True,
    )
    components = update_components(second_pass)

    unresolved = (
        _filter_cross_group_pairs(first_pass.union(second_pass), components)
        .select(explode("groups").alias("group"))
        .distinct()
    )
    unresolved = keep(
        _assign_groups(fingerprints, components).join(unresolved, "group", "left_semi")
    )
    if not (n_unresolved := unresolved.count()):
        return components
    remaining = find_candidates(
        unresolved,
        routes,
        spanning=False,
        batch_size=_ROUTES_AT_ONCE * n_lines // n_unresolved,
    )
    # Verify a small sample first: groups that should merge usually match within the first few pairs.
    sampled = get_top_rows(
        _filter_cross_group_pairs(remaining, components),
        [xxhash64("a", "b")],
        _FIRST_TRIES,
        ["groups"],
    )
    components = update_components(sampled := keep(sampled.select("a", "b")))
    remaining = keep(
        _filter_cross_group_pairs(remaining.subtract(sampled), components).select(
            "a", "b"
        )
    )
    return components if remaining.isEmpty() else update_components(remaining)


def _filter_cross_group_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose lines belong to different groups, with both group ids in `groups`."""
    labelled = relabel_nodes(
        relabel_nodes(pairs.selectExpr("*", "a AS x", "b AS y"), "x", components),
        "y",
        components,
    )
    return labelled.filter("x != y").select(
        "a", "b", sort_array(array("x", "y")).alias("groups")
    )


def _confirmed(
    pairs: DataFrame, lines: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    if pairs.isEmpty():
        return pairs
    line_ids = pairs.select(explode(array("a", "b")).alias("line"))
    contents = keep(prefilter_by_key(lines, line_ids, "line").distinct())
    joined = salted_join(pairs, contents.toDF("a", "content_a"), "a", spread_by="b")
    joined = salted_join(joined, contents.toDF("b", "content_b"), "b", spread_by="a")

    content_a = col("content_a")
    content_b = col("content_b")
    max_edits = similarity.allowed_edits(F.length(content_a), F.length(content_b))
    compared = joined.withColumn(
        "is_similar",
        within_edit_distance(content_a, content_b, max_edits, similarity.exact_chars),
    )
    undecided_contents = when(isnull("is_similar"), struct(content_a, content_b))
    compared = keep(
        compared.select("a", "b", "is_similar", undecided_contents.alias("open"))
    )
    matches = compared.filter("is_similar")
    undecided = compared.filter("is_similar IS NULL").select("a", "b", "open.*")
    if undecided.isEmpty():
        return matches.select("a", "b")
    return keep(
        union_by_name(
            matches,
            with_anchored_distance(undecided).filter(col("distance") <= max_edits),
        ).select("a", "b")
    )
