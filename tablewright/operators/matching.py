"""Finding the rows of a large table that have keys of another one, without moving the rest of them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 2**26  # bits, 8 MB


def possibly_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column``, a hash, may occur in ``keys``: all that do, and some others by chance.

    Every task gets a bitmap of fixed size, so rows that a later join would drop need not move to it."""
    place = F.pmod(F.col(column), F.lit(MARKS)) + 1
    marks = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("bucket")).where(marked).select(*rows.columns)


def with_keys_of(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` together occur in ``keys`` (NULL equal to NULL)."""
    code = F.xxhash64(*columns)
    near = possibly_among(rows.withColumn("_code", code), keys.select(code.alias("_code")), "_code")
    wanted = keys.select(*[F.col(c).alias(f"_key_{c}") for c in columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in columns])
    return near.join(wanted, same, "left_semi").select(*rows.columns)
