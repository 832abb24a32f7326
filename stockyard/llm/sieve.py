"""Bloom-style prefiltering for highly selective joins on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_FILTER_SLOTS = 1 << 20


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose join key may be in `keys_df`, so that a later exact join need not shuffle the rest.

    The filter is a broadcast bitset of at most `_FILTER_SLOTS` rows. Its false positive rate grows as it fills up,
    but it has no false negatives.
    """
    slot = pmod(shiftright(xxhash64(key), 6), lit(_FILTER_SLOTS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitset_df = broadcast(
        keys_df.groupBy(slot.alias("_slot")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return df.join(
        bitset_df,
        (slot == col("_slot")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )
