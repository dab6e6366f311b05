"""From a raw document table to a training mix.

Each stage takes the documents that the stage before it kept and returns documents of
the same columns; the last one adds the number of each copy. ``run`` writes every
stage's result before the next one reads it, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import find_benchmark_passages
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.mixing import mix_sources, repetition_rates
from tessera.llm.near_duplicates import join_near_duplicates
from tessera.llm.quality_rules import judge_quality
from tessera.llm.staging import row_key, stage


def quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents outside the limits of their language and source."""
    return judge_quality(docs, docs.columns).filter("kept").select("row.*")


def shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep a long line that many documents share in one of them only."""
    found = drop_shared_lines(docs, [c for c in docs.columns if c != "text"])
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of equal or similar texts."""
    first = join_near_duplicates(docs).filter("first").select(F.col("key").alias("first_key"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", row_key("doc_id", "text").alias("key"))
    kept = rows.join(stage(first, "kept-documents"), F.col("key") == F.col("first_key"), "left_semi")
    # Rows that agree in id and text, or in text where both lack an id, share a key.
    return kept.dropDuplicates(["key", "doc_id"]).select("row.*")


def benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark, docs.columns).filter("n_hit = 0").select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat documents so that every source has its target weight, in random order."""
    return mix_sources(docs, repetition_rates(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("shared lines", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, location), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, location)
