"""Check whether two normalised lines are within an edit distance threshold, avoiding quadratic work in most cases."""

from __future__ import annotations

from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    lag,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    transform,
)

from stockyard.functions.arrays import total
from stockyard.llm.documents import to_utf8_bytes

_LOOKAHEAD = 8
_COLUMNS_PER_CHECK = 16
_ANCHOR_CHARS, _PIECE_CHARS = 12, 512
_SCREENED_CHARS = 1024
_PAIRS_AT_ONCE = 1024
_MIN_PAIRS = 64
_CLASSES = 128


def within_edit_distance(
    left: Column, right: Column, max_edits: Column, exact_chars: int | None = None
) -> Column:
    """Return a boolean column indicating whether the Levenshtein distance is at most `max_edits`.

    The result is null if it would require an exact computation on a line longer than `exact_chars`.
    """

    def check_pair(
        left: str, right: str, max_edits: float, lower_bound: int
    ) -> bool | None:
        is_too_long = exact_chars and max(len(left), len(right)) > exact_chars
        if lower_bound > max_edits and not is_too_long:
            return False
        if _edit_distance_upper_bound(left, right) <= max_edits:
            return True
        return None if is_too_long else is_within_edit_distance(left, right, max_edits)

    def check_batch(
        left_lines: pa.Array, right_lines: pa.Array, limits: pa.Array
    ) -> pa.Array:
        sides = [
            [text.decode(errors="replace") for text in side.to_numpy(False)]
            for side in (left_lines, right_lines)
        ]
        results = map(
            check_pair,
            *sides,
            limits.to_numpy(False).tolist(),
            edit_distance_lower_bounds(*sides).tolist(),
        )
        return pa.array([*results], pa.bool_())

    # Mark the UDF as nondeterministic so the optimizer does not copy it into filters and evaluate it repeatedly.
    return arrow_udf(check_batch, "boolean").asNondeterministic()(
        to_utf8_bytes(left), to_utf8_bytes(right), max_edits
    )


def edit_distance_lower_bounds(lefts: list[str], rights: list[str]) -> np.ndarray:
    """Return a lower bound on each pair's edit distance, based on the longest common subsequence (LCS).

    The bound is the longer line's length minus an upper bound on the LCS length. Pairs of similar length are batched,
    which is much cheaper than computing their distances. The bound is 0 for long lines, or when there are too few
    pairs to benefit from batching.
    """
    max_lengths = np.maximum([*map(len, lefts)], [*map(len, rights)])
    bounds = np.zeros(len(lefts), np.int64)
    sorted_indices = np.argsort(max_lengths)
    sorted_indices = sorted_indices[max_lengths[sorted_indices] <= _SCREENED_CHARS]
    if len(sorted_indices) >= _MIN_PAIRS:
        for batch in np.array_split(
            sorted_indices, -(-len(sorted_indices) // _PAIRS_AT_ONCE)
        ):
            bounds[batch] = max_lengths[batch] - _lcs_upper_bounds(
                [lefts[i] for i in batch], [rights[i] for i in batch]
            )
    return bounds


def _lcs_upper_bounds(lefts: list[str], rights: list[str]) -> np.ndarray:
    """Return an upper bound on each pair's LCS length, using the bit-vector algorithm of Crochemore et al. (2001).

    Characters in the same class are treated as equal, which can only overestimate the length.
    """
    pattern = _encode_char_classes(lefts, padding=_CLASSES)
    text = _encode_char_classes(rights, padding=_CLASSES + 1)
    masks = np.zeros((-(-len(pattern) // 64), len(lefts) * (_CLASSES + 2)), np.uint64)
    for pos, mask_indices in enumerate(pattern):
        masks[pos // 64][mask_indices] |= np.uint64(1 << pos % 64)
    unmatched = ~np.zeros((len(masks), len(lefts)), np.uint64)
    for mask_indices in text:
        carry = False
        for word, mask in zip(unmatched, masks, strict=True):
            matches = word & mask.take(mask_indices)
            partial_sum = word + matches
            sum_with_carry = partial_sum + carry
            carry = (partial_sum < matches) | (sum_with_carry < partial_sum)
            np.bitwise_or(sum_with_carry, word ^ matches, out=word)
    return np.bitwise_count(~unmatched).sum(axis=0, dtype=np.int64)


def _encode_char_classes(lines: list[str], padding: int) -> np.ndarray:
    """Encode lines as an array of shape (position, line), with a distinct index per line and character class.

    Positions past the end of a line use the `padding` class.
    """
    codes = np.array(lines, "U").view(np.uint32).reshape(len(lines), -1)
    classes = np.where(
        np.arange(codes.shape[1]) < np.array([*map(len, lines)])[:, None],
        codes % _CLASSES,
        padding,
    )
    return np.ascontiguousarray(classes.T + np.arange(len(lines)) * (_CLASSES + 2))


def is_within_edit_distance(left: str, right: str, max_edits: float) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`, using the bit-vector algorithm of Myers (1999).

    The bit vectors hold the positive and negative vertical deltas (`vp`, `vn`) and horizontal deltas (`hp`, `hn`) for
    a whole column of the dynamic programming matrix. Values never decrease along the diagonal that ends in the final
    distance, so the computation exits early once that diagonal exceeds `max_edits`.
    """
    for _ in ("beginning", "end"):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    shorter, longer = sorted([left, right], key=len)
    char_masks = defaultdict(int)
    full_mask = (1 << len(longer)) - 1
    length_diff = len(longer) - len(shorter)
    for pos, char in enumerate(longer):
        char_masks[char] |= 1 << pos
    vp = full_mask
    vn = 0
    offset = 0
    lower_bound = length_diff
    while lower_bound <= max_edits < lower_bound + len(shorter) - offset:
        for char in (chunk := shorter[offset : offset + _COLUMNS_PER_CHECK]):
            matches = char_masks[char] | vn
            diagonal = ((matches & vp) + vp ^ vp) | matches
            hp = (vn | (diagonal | vp) ^ full_mask) << 1 | 1
            hn = (vp & diagonal) << 1
            vp = (hn | (diagonal | hp) ^ full_mask) & full_mask
            vn = hp & diagonal & full_mask
        offset += len(chunk)
        prefix_mask = (1 << length_diff + offset) - 1
        lower_bound = (
            offset + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )
    return lower_bound <= max_edits


def _edit_distance_upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by greedily aligning words in a single pass.

    Unaligned words count as deletions or insertions.
    """
    right_words = right.split(" ")
    pos = 0
    aligned_chars = 0
    for word in left.split(" "):
        if word in (lookahead := right_words[pos : pos + _LOOKAHEAD]):
            pos = pos + lookahead.index(word) + 1
            aligned_chars = aligned_chars + len(word) + 1
    return len(left) + len(right) + 2 - 2 * aligned_chars


def with_anchored_distance(pairs: DataFrame) -> DataFrame:
    """Add the approximate edit `distance` between `content_a` and `content_b` for pairs (`a`, `b`) of very long lines.

    Both lines are split into pieces at anchors (short shared substrings), and at even intervals where anchors are far
    apart. The sum of the per-piece distances never underestimates the true distance, and is exact if an optimal
    alignment passes through the split points.
    """
    ends = pairs.selectExpr(
        "a", "b", "struct(length(content_a) AS x, length(content_b) AS y) AS to"
    )
    window = Window.partitionBy("a", "b").orderBy("to.x")
    splits = (
        _find_anchors(pairs)
        .union(ends)
        .withColumn("to", struct("to.x", F.max("to.y").over(window).alias("y")))
    )
    starts = {side: lag(f"to.{side}", default=0).over(window) for side in "xy"}
    num_parts = expr(f"ceil(greatest(to.x - x, to.y - y, 1) / {_PIECE_CHARS})")
    bounds = [
        f"int({side} + (to.{side} - {side}) * (part - {offset}) div parts)"
        for side in "xy"
        for offset in (1, 0)
    ]
    pieces = (
        splits.withColumns(starts)
        .withColumn("parts", num_parts)
        .withColumn("part", expr("explode(sequence(1L, parts))"))
        .groupBy("a", "b")
        .agg(collect_list(array(*map(expr, bounds))).alias("pieces"))
    )

    def distance(piece: Column) -> Column:
        substring_a = substr(col("content_a"), piece[0] + 1, piece[1] - piece[0])
        return levenshtein(
            substring_a, substr(col("content_b"), piece[2] + 1, piece[3] - piece[2])
        )

    return (
        pairs.join(pieces, ["a", "b"])
        .withColumn("distance", total(transform("pieces", distance)))
        .drop("pieces")
    )


def _find_anchors(pairs: DataFrame) -> DataFrame:
    """For each piece of `content_a`, return the offsets (`to`) of an n-gram that occurs exactly once in `content_b`.

    The n-gram with the median shift is selected from each piece, making the result robust to a few spurious matches.
    """

    def extract_ngrams(column: str, pattern: str, position_col: str) -> DataFrame:
        matches = regexp_extract_all(column, lit(pattern), 1)
        return pairs.select(
            "a", "b", posexplode(matches).alias(position_col, "passage")
        )

    disjoint = extract_ngrams("content_a", f"(.{{{_ANCHOR_CHARS}}})", "x").withColumn(
        "x", col("x") * _ANCHOR_CHARS
    )
    overlapping = extract_ngrams(
        "content_b", f"(?=(.{{{_ANCHOR_CHARS}}})).", "y"
    ).groupBy("a", "b", "passage")
    unique = overlapping.agg(F.min("y").alias("y"), count("*").alias("count")).filter(
        "count = 1"
    )
    by_shift = sort_array(
        collect_list(expr("struct(y - x AS shift, struct(x, y) AS to)"))
    )
    per_piece = disjoint.join(unique, ["a", "b", "passage"]).groupBy(
        "a", "b", expr(f"x div {_PIECE_CHARS}")
    )
    return per_piece.agg(
        by_shift[(count("*") / 2).cast("int")]["to"].alias("to")
    ).select("a", "b", "to")
