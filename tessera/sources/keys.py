"""Hand-kept key lists: one identifier per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Leading and trailing white space removed from each line: blanks, tabs,
# carriage returns and newlines.
EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def clean_keys(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct trimmed keys of a one-column line table; blank lines dropped."""
    key = F.regexp_replace(F.col(column), EDGE_SPACE, "")
    return lines.select(key.alias("key")).filter(F.col("key") != "").distinct()


def read_key_list(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read plain-text key files (one key per line) as distinct trimmed keys."""
    return clean_keys(spark.read.text(paths), "value")
