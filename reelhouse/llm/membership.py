"""Pick the rows whose key may be in a large set, without shuffling the others.

The set is reduced to a bitmap of hashed keys whose size never grows (8 MB at most), so it can
always be broadcast. A set too large for it lets more rows through, but never misses one, so
callers join what is left with the exact keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def split_by_membership(df: DataFrame, key: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` may be among the one column of ``members``, and rows whose key is not; NULL is a key like others."""
    place = _place(F.col(members.columns[0]))
    # At most BITS / 32768 rows of 4 KB.
    pages = members.groupBy(F.bitmap_bucket_number(place).alias("_page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    placed = df.withColumn("_place", _place(F.col(key))).withColumn("_page", F.bitmap_bucket_number("_place"))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(bitmap_bit_position(_place) div 8 + 1 as int), 1)), 16, 10) as int)")
    hit = F.coalesce(F.getbit(byte, F.pmod(F.bitmap_bit_position("_place"), F.lit(8)).cast("int")) == 1, F.lit(False))
    marked = placed.join(F.broadcast(pages), "_page", "left").withColumn("_hit", hit)
    return marked.where("_hit").select(*df.columns), marked.where("NOT _hit").select(*df.columns)
