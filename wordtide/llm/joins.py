"""Join wide document rows to narrow lookup tables while shuffling as little text as possible.

A small table is broadcast, which avoids the shuffle entirely. For a larger table, only a bitmap of
its hashed join keys is broadcast, and only rows that pass this filter are shuffled. This scales to
a few hundred times more keys, beyond which all rows are shuffled. The result is always the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.skew import LookupTable, get_broadcast_threshold

# Sizes of a `bitmap_construct_agg` bitmap and of a row that stores one.
_PAGE_BITS = 1 << 15
_PAGE_BYTES = _PAGE_BITS // 8 + 64
# The bitmap's false positive rate is about 1 / bits per key.
_TARGET_BITS_PER_KEY = 64
_MIN_BITS_PER_KEY = 2


def size_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    hot_keys: bool = False,
) -> DataFrame:
    """Join a wide `df` to `lookup_df`. `how` is `inner`, `left`, `left_semi` or `left_anti`.

    Set `hot_keys` if the join keys may be skewed. `df` may be evaluated more than once, so it must
    be deterministic.
    """
    lookup = LookupTable(lookup_df, join_keys)
    if lookup.is_small:
        return lookup.join(df, how)
    candidates_df, unmatched_df = split_by_keys(df, lookup.table, join_keys)
    if hot_keys:
        joined_df = lookup.join(candidates_df, how)
    else:
        joined_df = candidates_df.join(lookup.table, list(join_keys), how)
    if how in ("left", "left_anti"):
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may have a match in `lookup_df` and rows that definitely do not.

    Neither output is shuffled. The bitmap filter stays within the broadcast threshold.
    """
    n_keys = max(1, lookup_df.count())
    target_pages = -(-n_keys * _TARGET_BITS_PER_KEY // _PAGE_BITS)
    n_pages = min(
        target_pages, get_broadcast_threshold(lookup_df.sparkSession) // _PAGE_BYTES
    )
    if n_pages * _PAGE_BITS < n_keys * _MIN_BITS_PER_KEY:
        return df, df.limit(0)

    # Cast to string so both sides hash identically even if one has a narrower type.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in join_keys))
    page = F.pmod(F.shiftright(key_hash, 32), n_pages)
    bit = F.pmod(key_hash, _PAGE_BITS).cast("int")
    bitmap_df = lookup_df.groupBy(page.alias("page")).agg(
        F.bitmap_construct_agg(bit).alias("bits")
    )

    byte = F.substring("bits", F.shiftright("bit", 3) + 1, 1)
    is_set = F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("bit") % 8) == 1
    in_bitmap = (F.col("own_page") == F.col("page")) & is_set
    hashed_df = df.select(
        F.struct("*").alias("row"), page.alias("own_page"), bit.alias("bit")
    )
    return (
        hashed_df.join(F.broadcast(bitmap_df), in_bitmap, "left_semi").select("row.*"),
        hashed_df.join(F.broadcast(bitmap_df), in_bitmap, "left_anti").select("row.*"),
    )
