"""Named jobs over the tables of a corpus: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing
from tessera.llm.decontaminate import find_benchmark_passages
from tessera.llm.html_text import extract_main_text
from tessera.llm.language_id import identify_languages, learn_languages
from tessera.llm.lexical_search import rank_documents
from tessera.llm.line_dedup import drop_shared_lines
from tessera.llm.near_duplicates import join_near_duplicates
from tessera.llm.quality_classifier import learn_quality, score_quality
from tessera.llm.quality_rules import judge_quality
from tessera.llm.repeated_text import remove_repeated_text
from tessera.llm.staging import some_rows
from tessera.llm.token_counts import count_tokens
from tessera.llm.toxicity import learn_toxicity, score_toxicity


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def held_out(id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """One of ``folds`` even parts of all documents, which models don't learn from."""
    return F.crc32(F.col(id).cast("string")) % folds == fold


def repeated_text(spark: SparkSession, location: str) -> DataFrame:
    """What stays of each document once every 200-byte string with a second occurrence is cut."""
    out = remove_repeated_text(read(spark, location, "documents"), width=200)
    return out.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Words of each document that stand in a ten-word passage of a benchmark item, and the items found."""
    found = find_benchmark_passages(read(spark, location, "documents"), read(spark, location, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """The corpus with each source repeated or thinned to its target weight, in random order."""
    docs = read(spark, location, "documents")
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    judged = judge_quality(read(spark, location, "documents"), ["doc_id"])
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of each document in the 50k byte-level vocabulary of the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, location, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer, ["doc_id", "n_bytes"])
    return counted.select("row.*", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """What stays of each document once long lines that five documents share are kept in one of them only."""
    out = drop_shared_lines(read(spark, location, "documents"), ["doc_id"])
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_text(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(read(spark, location, "pages"), ["page_id", "url"])
    return found.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """For each document its group of equal and similar texts, and how many documents it is similar to."""
    return join_near_duplicates(read(spark, location, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "n_links")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    labels = read(spark, location, "labels").select("doc_id", "quality")
    model = learn_quality(docs.filter(~held_out()).join(labels, "doc_id"))
    scored = score_quality(docs, model, ["doc_id"])
    return scored.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read(spark, location, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())), ["doc_id"])
    return found.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("lang").alias("lang_pred"),
        F.col("margin").alias("score"), "rejected")


def toxicity(spark: SparkSession, location: str) -> DataFrame:
    """A toxicity score for every document, learned from 100,000 labelled ones that aren't held out."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    labels = read(spark, location, "labels").select("doc_id", "toxic").filter(~held_out(folds=3, fold=1))
    model = learn_toxicity(docs.join(some_rows(labels, "doc_id", 100_000), "doc_id"))
    scored = score_toxicity(docs, model, ["doc_id"])
    return scored.select(
        "row.doc_id", held_out("row.doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def ranked_documents(spark: SparkSession, location: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    found = rank_documents(read(spark, location, "documents"), read(spark, location, "benchmark"), k=20)
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
