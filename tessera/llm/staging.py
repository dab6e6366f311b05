"""Written intermediate tables, and keys that tell rows of a document table apart."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.fixpoint import ensure_checkpoint_dir
from tessera.functions.joins import checked_broadcast


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor repeats no earlier work, and Spark plans their joins from the
    real size of the table: it broadcasts only what is under
    ``spark.sql.autoBroadcastJoinThreshold``. Like checkpoints, the files stay
    until the folder is cleared.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def row_key(*columns: Column | str) -> Column:
    """A 64-bit key of a row's id and text.

    Rows without an id, or with the id of another row, keep their own key as
    long as their texts differ; rows that agree in both share one, and get the
    same result.
    """
    return F.xxhash64(*columns)


def partitions_for(df: DataFrame, column: str, bytes_each: int = 64 << 20) -> int:
    """Partitions that keep about ``bytes_each`` of text apiece, and no fewer than the session's own number."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // bytes_each))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def some_rows(df: DataFrame, id: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer, chosen by a hash of their id.

    The result is broadcast when joined: there are never over twice as many, which is checked.
    """
    share = rows / max(1, df.count())
    if share < 1:
        place = F.pmod(F.xxhash64(F.col(id), F.lit("some rows")), F.lit(1 << 30)) / (1 << 30)
        df = df.filter(place < share)
    return checked_broadcast(df, 2 * rows)
