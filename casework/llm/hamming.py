"""Similarity join on 64-bit fingerprints by Hamming distance.

Uses multi-index hashing (Norouzi, Punjani and Fleet, 2012). Two fingerprints within ``radius`` bits
differ by at most ``radius // 4`` bits in at least one of their four 16-bit blocks. One side is
indexed under every block value within that distance, so an equi-join on blocks finds every match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCKS, _BLOCK_BITS = 4, 16


def within_radius(
    probe_df: DataFrame, build_df: DataFrame, radius: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows with equal ``on`` keys whose ``fingerprint`` differs by at most ``radius`` bits.

    The result has the columns of ``probe_df`` plus the remaining columns of ``build_df``, which
    should be the smaller side. Rows are deduplicated, so each pair appears once and a very frequent
    fingerprint adds no extra cost.
    """
    flip_masks = [
        mask
        for mask in range(1 << _BLOCK_BITS)
        if mask.bit_count() <= radius // _BLOCKS
    ]
    flip_col = F.explode(F.expr(f"array({', '.join(map(str, flip_masks))})")).alias(
        "flip"
    )
    index = (
        _explode_blocks(build_df)
        .select("*", flip_col)
        .withColumnRenamed("fingerprint", "filed")
    )
    index = index.withColumn("bits", F.col("bits").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded bit flips, so it might
    # otherwise broadcast a large index.
    pairs = _explode_blocks(probe_df.distinct()).join(
        index.hint("merge"), [*on, "block", "bits"]
    )
    is_match = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("filed"))) <= radius
    return (
        pairs.filter(is_match)
        .select(*dict.fromkeys(probe_df.columns + build_df.columns))
        .distinct()
    )


def _explode_blocks(df: DataFrame) -> DataFrame:
    blocks = (
        F.shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        for block in range(_BLOCKS)
    )
    return df.select("*", F.posexplode(F.array(*blocks)).alias("block", "bits"))
