"""Audit tab-separated files before they are loaded or published.

A file is expected to have a header line; every other line must have as
many fields as the header, and no field may start or end with white space
(a sign of hand editing that silently breaks exact-match joins). Quoted fields
may hold separators and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.joins import checked_broadcast

# Bound on the per-file header table that is broadcast to every task.
MAX_FILES = 1_000_000


def audit_delimited(spark: SparkSession, paths: Iterable[str], sep: str = "\t") -> DataFrame:
    """``path, line, problem, fields, expected`` for every faulty line of the files under ``paths``.

    ``problem`` is ``field_count`` (the line's field count differs from its
    file's header) or ``stray_whitespace`` (a field with leading or trailing
    blanks or tabs). Files are read as text in parallel; each file's header
    width (its first line, found by block offset and order within the
    block) is one row per file, joined back on the file name. Lines are
    reported by content, since a distributed text read has no line numbers.
    A line break after an odd number of quotes is part of a field, so each
    file is sorted in one task to join such lines; keep files to a size that a
    task can sort.
    """
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        # Position of the line: its block's offset in the file, then its order in the block.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("pos"),
        F.col("value").alias("line"),
    )
    so_far = Window.partitionBy("path").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    # A line begins a record if the quotes before it are paired.
    begins = ((F.sum(quotes).over(so_far) - quotes) % 2 == 0).cast("long")
    records = (
        raw.withColumn("begins", begins).withColumn("record", F.sum("begins").over(so_far)).groupBy("path", "record")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("lines"))
        .select("path", F.col("lines")[0]["pos"].alias("pos"), F.array_join(F.col("lines.line"), "\n").alias("line"))
    )
    tab = re.escape(sep)
    field = rf'{tab}("[^"]*+(?:""[^"]*+)*+"(?={tab}|\z)|[^{tab}]*)'
    cells = F.regexp_extract_all(F.concat(F.lit(sep), "line"), F.lit(field), 1)
    bare = F.transform(cells, lambda c: F.regexp_replace(c, r'(?s)^"(.*)"\z', "$1"))
    fields = records.select("path", "pos", "line", bare.alias("f"))
    headers = fields.groupBy("path").agg(F.min_by(F.size("f"), F.col("pos")).alias("expected"))
    # One row per file: broadcast it (after a size check) so that the lines
    # of one large file are not all shuffled to a single task.
    body = fields.join(checked_broadcast(headers, MAX_FILES), "path")
    counted = body.select("path", "line", F.size("f").alias("fields"), "expected", "f")
    wrong_count = counted.filter(F.col("fields") != F.col("expected")).select(
        "path", "line", F.lit("field_count").alias("problem"), "fields", "expected"
    )
    stray = counted.filter(F.exists("f", lambda x: x.rlike(r"^[ \t]|[ \t]$"))).select(
        "path", "line", F.lit("stray_whitespace").alias("problem"), "fields", "expected"
    )
    return wrong_count.unionByName(stray)
