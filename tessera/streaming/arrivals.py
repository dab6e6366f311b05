"""Run the vocabulary checks on axiom-line files as they land in a folder.

Each new Parquet file in ``lines_dir`` holds lines ``(source, line_no,
text)`` of one or more complete vocabulary files (a new version of a
mirror, say). A Structured Streaming file source picks up only files it
has not seen, and each micro-batch parses its lines, runs every enabled
check and writes one summary row per check and source.

Fault tolerance comes from the stream's checkpoint: the set of files a
batch covered is logged before the batch runs, so a restarted query (or a
batch retried after a lost executor) processes exactly the same files and
overwrites its own output folder ``batch_id=<n>`` whole; nothing is
appended twice. With the ``availableNow`` trigger the job processes
everything that has arrived and stops, which suits a scheduled run; with
a processing-time trigger it keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.fixpoint import cut
from tessera.operators.checks import ENABLED_CHECKS, check_summary, declaration_errors
from tessera.sources.axiom_lines import parse_axiom_lines

LINE_SCHEMA = "source string, line_no long, text string"
# Checks run on each arriving file: the enabled checks plus declarations,
# since a new file version most often breaks by using an undeclared term.
ARRIVAL_CHECKS = {**ENABLED_CHECKS, "declaration_errors": declaration_errors}


def summarise_batch(lines: DataFrame, batch_id: int) -> DataFrame:
    """``batch_id, source, check, n, passed`` for the vocabulary files in ``lines``.

    Checks run per source, since each file is a vocabulary of its own.
    Sources are few per batch, so the per-source loop stays small; the
    lines of each source are processed by the cluster.
    """
    # Parsing is a wide projection: store its result once for all checks.
    parsed = cut(parse_axiom_lines(lines))
    sources = sorted(r["source"] for r in lines.select("source").distinct().collect())
    out = None
    for src in sources:
        ax = parsed.filter(F.col("source") == src)
        part = check_summary(ax, ARRIVAL_CHECKS).select(F.lit(batch_id).alias("batch_id"), F.lit(src).alias("source"), "check", "n", "passed")
        out = part if out is None else out.unionByName(part)
    if out is None:
        spark = lines.sparkSession
        return spark.createDataFrame([], "batch_id long, source string, check string, n long, passed boolean")
    return out.withColumn("batch_id", F.col("batch_id").cast("long"))


def check_arrivals(
    spark: SparkSession,
    lines_dir: str,
    out_dir: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream; returns the running query (``awaitTermination`` to wait)."""
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        summarise_batch(batch, batch_id).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        batch.unpersist()

    writer = (
        spark.readStream.schema(LINE_SCHEMA).parquet(lines_dir)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
