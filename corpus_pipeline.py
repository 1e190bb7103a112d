"""From raw documents to a training mix: drop junk, copies, repeated passages and benchmark leaks, then weigh languages.

Each stage takes (spark, docs, data_dir), where docs is what the stage before kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import benchmark_passages
from tablewright.llm.mixing import mix_to_targets
from tablewright.llm.near_duplicates import has_words, near_duplicate_groups
from tablewright.llm.quality_model import learn_quality, quality_scorer
from tablewright.llm.queries import GOOD_SCORE, LANGUAGE_TARGETS, reviewed_languages
from tablewright.llm.storage import stored
from tablewright.llm.suffix_dedup import remove_repeated_bytes
from tablewright.sources.tables import table_path


def text_code() -> Column:
    """Tells rows apart that have an id in common, as the operators do."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    score = quality_scorer(learn_quality(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    return docs.where(score("text") >= GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id; texts without words all stay."""
    worded = has_words(F.col("text"))
    rows = docs.where(worded)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_code")).alias("first")
    kept = near_duplicate_groups(rows).groupBy("group_code").agg(first)
    same = rows["doc_id"].eqNullSafe(kept["first"]["doc_id"]) & (F.xxhash64(F.coalesce(rows["text"], F.lit(""))) == kept["first"]["text_code"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where(~worded))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take strings of 200 bytes that stand more than once out of the texts; documents stay."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = remove_repeated_bytes(docs, as_text=True, carry=others)
    value = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return found.select(*[value.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    found = stored(leaks.select(F.col("doc_id").alias("leak_id"), "text_code").distinct(), "leaks")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leak_id"]) & (text_code() == found["text_code"]), "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document the rate that brings the languages to their target shares."""
    labelled = reviewed_languages(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return mix_to_targets(docs, labelled, LANGUAGE_TARGETS)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("language_mix", mix_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
