"""The operators applied to whole tables of a data folder, with their usual parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.centroid_clustering import cluster_vectors
from tablewright.llm.decontamination import benchmark_passages
from tablewright.llm.exact_search import exact_nearest
from tablewright.llm.license_scan import scan_licenses
from tablewright.llm.mixing import mix_to_targets
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.quality_model import learn_quality, quality_scorer
from tablewright.llm.substring_dedup import remove_copied_passages
from tablewright.llm.suffix_dedup import remove_repeated_bytes
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.url_filter import UrlRule, judge_urls
from tablewright.llm.vector_search import nearest_vectors
from tablewright.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
#: Share of all tokens that each language shall have.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "es": 0.15, "fr": 0.15}
GOOD_SCORE = 0.3


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: the smallest id in it, and a code that no other group has."""
    return near_duplicate_groups(_read(spark, data_dir, "documents")).select("doc_id", "group_id", "group_code")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path with the rule that fits it best."""
    return judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that languages have their target shares; learned from reviewed documents."""
    documents = _read(spark, data_dir, "documents")
    return mix_to_targets(documents, reviewed_languages(documents, _read(spark, data_dir, "labels")), LANGUAGE_TARGETS)


def reviewed_languages(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Text and language of reviewed documents, those of at most ``sample`` ids in ``labels``."""
    ids = labels.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    return documents.join(F.broadcast(ids), "doc_id").select("doc_id", "text", F.col("lang").alias("domain"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document by the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return count_tokens(_read(spark, data_dir, "documents"), definition, limit=512)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names, by exact phrases and by notices with a few edits."""
    found = scan_licenses(_read(spark, data_dir, "documents"))
    base = F.transform("places", lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["word"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["word"])).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.transform("notices", lambda x: x["label"]))).alias("labels"), "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document has a passage of the benchmark."""
    return benchmark_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")).drop("text_code")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that stand more than once in the corpus."""
    found = remove_repeated_bytes(_read(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of the fit."""
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    score = quality_scorer(learn_quality(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    found = remove_copied_passages(_read(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda total, x: total + (x["end"] - x["start"]))
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among eight, its squared distance, and the inertia and digest of its centroid."""
    found, centroids = cluster_vectors(_read(spark, data_dir, "embeddings"), k=8)
    totals = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {row["cluster"]: int(row["inertia"]) for row in totals}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), ",".join(map(str, c))) for i, c in enumerate(centroids)]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, numbers string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("numbers", 256).alias("centroid_sha256"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every vector whose id is divisible by 50."""
    return exact_nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
