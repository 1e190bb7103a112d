"""URL rules judged by a cascade of Bloom filters, with DataFrame functions only.

A rule names a host, which also stands for its subdomains, and a path prefix. Each url yields one key
for every shape a rule can have (so many host labels, so many path characters), and a url's rule is the
longest of its keys that is listed.

Membership is exact without a join. Level 1 of the cascade holds the listed keys. Over all keys of the
corpus it also accepts some that aren't listed; level 2 holds exactly those, level 3 the listed keys
that level 2 wrongly accepts, and so on until a level accepts nothing wrong. A key is listed if the first
level that rejects it has an even number. The levels are sized by the rule list, which the caller holds
in memory, and by the logarithm of the number of corpus keys, so they are small enough to send along.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BITS = 64


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path

    @property
    def shape(self) -> tuple[int, int]:
        return self.host.count(".") + 1, len(self.path)


@dataclass(frozen=True)
class BloomLevel:
    seed: int
    hashes: int
    words: tuple[int, ...]

    def accepts(self, key: Column) -> Column:
        words = F.lit(list(self.words)).cast("array<bigint>")
        bits = len(self.words) * WORD_BITS

        def is_set(i: int) -> Column:
            place = F.pmod(F.xxhash64(key, F.lit(self.seed + i)), F.lit(bits))
            word = F.get(words, (place / WORD_BITS).cast("int"))
            # getbit takes the position as a column
            return F.getbit(word, F.pmod(place, F.lit(WORD_BITS)).cast("int")) == 1

        return reduce(lambda a, b: a & b, (is_set(i) for i in range(self.hashes)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a url without '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def build_level(keys: DataFrame, count: int, error: float, seed: int) -> BloomLevel:
    """A Bloom filter over the column ``key`` of ``count`` rows that wrongly accepts about ``error`` of other keys."""
    bits = max(1, math.ceil(max(1, count) * -math.log(error) / math.log(2) ** 2 / WORD_BITS)) * WORD_BITS
    hashes = max(1, round(bits / max(1, count) * math.log(2)))
    places = keys.select(
        F.explode(F.array(*[F.pmod(F.xxhash64("key", F.lit(seed + i)), F.lit(bits)) for i in range(hashes)])).alias("place")
    )
    rows = (
        places.groupBy((F.col("place") / WORD_BITS).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(place % {WORD_BITS} as int)))").alias("value"))
        .collect()  # as long as the filter itself
    )
    words = [0] * (bits // WORD_BITS)
    for row in rows:
        words[row["word"]] = row["value"]
    return BloomLevel(seed, hashes, tuple(words))


def build_cascade(listed: DataFrame, corpus_keys: DataFrame) -> list[BloomLevel]:
    """Levels that tell listed keys from all other keys of the corpus; both frames have the column ``key``."""
    size, others = listed.count(), corpus_keys.select(F.approx_count_distinct("key")).first()[0]
    if not size:
        return []
    levels: list[BloomLevel] = []
    inside, outside = listed, corpus_keys.join(listed, "key", "left_anti")
    # The first level lets through about as many foreign keys as there are listed ones.
    error = min(0.5, math.sqrt(0.5) * size / max(1, others))
    while True:
        levels.append(build_level(inside, size, error, seed=100 * len(levels)))
        wrong = outside.where(levels[-1].accepts(F.col("key"))).distinct()
        size = wrong.count()
        if not size:
            return levels
        inside, outside, error = wrong, inside, 0.5


def in_cascade(levels: Sequence[BloomLevel], key: Column) -> Column:
    """Whether a key of the corpus is listed."""
    found = F.lit(len(levels) % 2 == 1)
    for number in range(len(levels), 0, -1):
        # rejected by an odd level: not listed; by an even level: listed
        found = F.when(~levels[number - 1].accepts(key), F.lit(number % 2 == 0)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow", *, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Return id, host, path, rule and verdict of every page.

    ``rule`` is the longest listed key that fits, or null; its verdict holds, else ``otherwise``. Repeated
    pages keep their own rows, other columns of ``pages`` are ignored, and an empty table gives no rows.
    """
    host, path = url_parts(F.col(url_column))
    urls = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    shapes = sorted({rule.shape for rule in rules}, key=lambda s: (-s[0], -s[1]))

    def key(labels: int, length: int) -> Column:
        return F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))

    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    spark = pages.sparkSession
    corpus = urls.select(F.explode(F.array(*[key(*shape) for shape in shapes])).alias("key"))

    def cascade(verdict: str | None) -> list[BloomLevel]:
        keys = sorted({r.key for r in rules if verdict in (None, r.verdict)})
        return build_cascade(spark.createDataFrame([(k,) for k in keys], "key string"), corpus)

    listed, blocked = cascade(None), cascade("block")
    candidates = [F.when(in_cascade(listed, key(*shape)), key(*shape)) for shape in shapes]
    longest = F.array_compact(F.array(*candidates))
    longest = F.get(F.array_sort(longest, lambda a, b: F.length(b) - F.length(a)), F.lit(0))
    judged = urls.withColumn("rule", longest)
    verdict = F.when(F.col("rule").isNull(), otherwise)
    verdict = verdict.when(in_cascade(blocked, F.col("rule")), "block").otherwise("allow") if blocked else verdict.otherwise("allow")
    return judged.withColumn("verdict", verdict)
