"""Small invented corpora for the tests of the text operators: copies, shared passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, node string, text_code string, found int, carried int"
#: Texts that are easy to get wrong: missing, empty, blank, one letter, other scripts, control characters, a special string.
ODD = [None, "", "   \n\t", "a", "é" * 300, "漢字かな交じり文 " * 60, "\x00\x0b\x1f  word word", "one<|endoftext|>two", "x" * 900, "🙂 " * 130]


def words(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Texts with passages in common, exact copies, repeats within a text, and the odd ones."""
    rng = random.Random(seed)
    passages = [words(rng, n) for n in (49, 50, 51, 70, 140)]
    texts: list[str | None] = list(ODD) + ODD[2:]
    for i in range(60):
        body = words(rng, rng.randrange(0, 160))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(body) + 1)
            body[at:at] = rng.choice(passages)
        texts.append((" " if i % 3 else "\n").join(body))
    texts += texts[30:36] + [" ".join(words(rng, 3000) + passages[4] * 3)]
    return list(enumerate(texts))


def as_table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows with more columns, whose names the operators may use for their own."""
    return spark.createDataFrame([(i, t, "n", "c", 1, 2) for i, t in rows], SCHEMA).repartition(3)
